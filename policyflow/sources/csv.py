"""CSV sources: physical lines with their line numbers, and the typed policy scan.

``scan_lines`` reads text files into (source_file, line_no, line) without a
single-task pass: the lines are written once to the shared work folder with
the split they came from and their order in it. A small per-split count table,
read from that copy, gives each split its offset within the file. The files
themselves are read once, so it doesn't matter how Spark would cut them later.

``parse_policy_lines`` turns such lines into typed policy rows, leniently:
each file's header line and blank lines are skipped, and every malformed field
becomes null, so no line fails the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policyflow.functions.csv_fields import parsed_fields, strip_carriage_return
from policyflow.session import stage

HEADER_LINE_NO = 1
# Above this many file splits the offsets are joined by shuffle, not broadcast.
MAX_BROADCAST_SPLITS = 500_000


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every physical line of the text files at ``paths``, numbered from 1 per file.

    Lines split on '\\n' only, so a carriage return stays part of its line.
    Within a split the scan keeps file order, so a line's position in its split
    is its id minus the split's first id; the split's offset is the number of
    lines in earlier splits of the same file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    scanned = stage(
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("seq"),
            F.col("value").alias("line"),
        ),
        "scanned-lines",
    )
    splits = scanned.groupBy("source_file", "block_start").agg(
        F.count("*").alias("lines"), F.min("seq").alias("first_seq")
    )
    in_file = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.withColumn("offset", F.coalesce(F.sum("lines").over(in_file), F.lit(0)))
    # One row per split.
    offsets = stage(offsets, "split-offsets")
    side = F.broadcast(offsets) if offsets.count() <= MAX_BROADCAST_SPLITS else offsets
    return scanned.join(side, ["source_file", "block_start"]).select(
        "source_file",
        (F.col("offset") + F.col("seq") - F.col("first_seq") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )


def parse_policy_lines(lines: DataFrame) -> DataFrame:
    """Typed policy rows from (source_file, line_no, line) CSV lines.

    Skips each file's line 1 (the header, never checked) and lines that are
    empty once one trailing carriage return is removed.
    """
    body = lines.where(
        (F.col("line_no") != HEADER_LINE_NO) & (strip_carriage_return("line") != "")
    )
    return body.select("source_file", "line_no", *parsed_fields("line"))


def scan_policy_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed policy rows of the CSV files at ``paths`` (see :func:`parse_policy_lines`)."""
    return parse_policy_lines(scan_lines(spark, paths))
