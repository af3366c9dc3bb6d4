"""Session helpers: a recommended configuration and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces partitions at run time and splits skewed join partitions; the time
# zone is pinned so that stamps are UTC wall time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}

# Files that a task writes at the same time.
OPEN_FILES = 64


def build_session(master: str | None = None, app_name: str = "policyflow", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    Jobs stage intermediate tables and keep streaming progress there, so it
    must be on storage every executor can reach. Raises if none is configured
    on a cluster.
    In local mode, where every task runs in one process, a session without the
    setting gets a fresh temporary folder as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="policyflow-"))
        configured = sc.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call setCheckpointDir) "
            "to a folder on storage that all executors reach"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared work folder for one run."""
    return f"{shared_work_dir(spark)}/policyflow/{purpose}-{uuid.uuid4().hex}"


def write_folders(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` with a folder for each value of ``column``.

    A task keeps a file open for each of its folders, so it need not sort its rows
    by folder first. If it has more than OPEN_FILES folders, it sorts the rest.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(OPEN_FILES))
    try:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        writer.partitionBy(column).parquet(path)
    finally:
        conf.set(setting, before)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it as read back.

    Later steps then read files that every executor reaches, instead of
    computing ``df`` again; a lost executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
