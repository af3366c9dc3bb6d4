"""Processed Parquet snapshots: one unpartitioned folder per transform run.

The newest snapshot is found from Spark's own file listing of the processed
root (``binaryFile`` reading only path and modification time, never file
contents), and the whole folder is read, every part file included.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions.paths import folder_of

log = logging.getLogger(__name__)


def snapshot_folder(root: str, run_time: datetime, prefix: str = domain.PROCESSED_FOLDER_PREFIX) -> str:
    """``{root}/{prefix}yyyyMMdd_HHmmss`` for a run time."""
    return f"{root.rstrip('/')}/{prefix}{run_time:%Y%m%d_%H%M%S}"


def write_snapshot(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet to ``path``, replacing a folder of that name.

    The row count is observed during the write itself, so it costs no second
    scan, and is logged and returned.
    """
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(obs.get.get("rows", 0))
    log.info("wrote %d rows to %s", rows, path)
    return rows


def parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, modified_at) of every .parquet file under ``root``, recursively."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path", F.col("modificationTime").alias("modified_at"))
    )


def latest_snapshot_folder(spark: SparkSession, root: str) -> str:
    """Folder of the .parquet file with the greatest modification time (ties to
    the greater path). Raises FileNotFoundError if the root holds no Parquet."""
    try:
        files = parquet_files(spark, root)
        row = files.orderBy(F.col("modified_at").desc(), F.col("path").desc()).select(
            folder_of("path").alias("folder")
        ).head()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"processed root {root} does not exist") from exc
        raise
    if row is None:
        raise FileNotFoundError(f"no .parquet file under {root}")
    return row["folder"]


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every part file of the newest processed snapshot."""
    return spark.read.parquet(latest_snapshot_folder(spark, root))
