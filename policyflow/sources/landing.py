"""Landing raw snapshots: copy an upload folder's files line for line into a new,
time-stamped raw snapshot folder, keeping every earlier snapshot.

Spark's text writer writes the lines, so attempts of one task can't collide and
the storage settings are those of every other table. Files get their names in a
hidden folder, which is renamed to the snapshot folder at the end: a landing that
breaks off leaves no snapshot folder, and can be run again. A finished folder
is never overwritten.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions.paths import file_name_of, folder_of
from policyflow.sources import files

log = logging.getLogger(__name__)


def raw_snapshot_folder(raw_root: str, run_time: datetime, prefix: str = domain.RAW_FOLDER_PREFIX) -> str:
    return f"{raw_root.rstrip('/')}/{prefix}{run_time:%Y%m%d_%H%M%S}"


def storage_path(path: str, store_root: str | None) -> str:
    """Where an object path is stored. With ``store_root``, the bucket and key of
    ``scheme://bucket/key`` are placed under it; otherwise the path itself."""
    if not store_root:
        return path
    rest = path.split("://", 1)[1] if "://" in path else path.lstrip("/")
    return f"{store_root.rstrip('/')}/{rest}"


def copied_lines(lines: DataFrame, source_folder: str, target_folder: str) -> DataFrame:
    """(target_file, line_no, line) for every line of every file in ``source_folder``."""
    prefix = target_folder.rstrip("/") + "/"
    return lines.where(folder_of("source_file") == source_folder).select(
        F.concat(F.lit(prefix), file_name_of("source_file")).alias("target_file"),
        "line_no",
        "line",
    )


def write_text_files(lines: DataFrame, folder: str, work: str) -> dict:
    """Write (target_file, line_no, line) rows to ``folder``, one text file for
    each target file under its own name, one line each, in line order.

    A file is written by one task, which streams its lines. ``work`` is a new folder
    on the same storage; its files are renamed into ``folder``. Returns the
    number of files, lines and bytes.
    """
    spark = lines.sparkSession
    # One row per file of an upload.
    numbers = lines.select("target_file").distinct().withColumn("file_no", F.row_number().over(Window.orderBy("target_file")))
    named = {row["file_no"]: row["target_file"].rsplit("/", 1)[-1] for row in numbers.collect()}
    seen = Observation("landed")
    rows = lines.join(numbers, "target_file").repartition("file_no").sortWithinPartitions("file_no", "line_no")
    rows.select("file_no", F.col("line").alias("value")).observe(
        seen, F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes")
    ).write.partitionBy("file_no").option("maxRecordsPerFile", 0).option("compression", "none").text(work)
    files.make_folder(spark, folder)
    for number, name in named.items():
        part = f"{work}/file_no={number}"
        (written,) = (x for x in files.names_in(spark, part) if x.startswith("part-"))
        files.move(spark, f"{part}/{written}", f"{folder}/{name}")
    return {"files": len(named), "lines": int(seen.get["lines"]), "bytes": int(seen.get["bytes"] or 0)}


def land_upload(
    lines: DataFrame,
    upload_folder: str,
    raw_root: str,
    run_time: datetime,
    store_root: str | None = None,
) -> tuple[DataFrame, dict]:
    """Copy ``upload_folder``'s files into ``{raw_root}/insurance_<run time>/``.

    Fails with FileExistsError if that folder already exists; earlier snapshot
    folders are never touched. The folder appears complete, with a ``_SUCCESS``
    marker. Logs the lines and bytes landed, and returns the copied lines with
    the totals.
    """
    spark = lines.sparkSession
    target = raw_snapshot_folder(raw_root, run_time)
    stored = storage_path(target, store_root)
    if files.path_exists(spark, stored):
        raise FileExistsError(f"raw snapshot {target} already exists")
    copied = copied_lines(lines, upload_folder, target)
    work = f"{stored.rsplit('/', 1)[0]}/_landing-{uuid.uuid4().hex}"
    totals = write_text_files(copied, f"{work}/finished", f"{work}/written")
    files.write_text(spark, f"{work}/finished/{domain.SUCCESS_MARKER}", "")
    files.move(spark, f"{work}/finished", stored)
    files.remove(spark, work)
    summary = {"target": target, **totals}
    log.info("landed %(files)d files, %(lines)d lines, %(bytes)d bytes into %(target)s", summary)
    return copied, summary
