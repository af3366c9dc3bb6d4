"""Readers for the landing catalog: typed policy rows, raw lines and the listing.

A landing catalog folder holds these Parquet tables:

* ``policy_rows``  -- the typed reading of every landed snapshot CSV line
  (``source_file``, ``line_no`` and the seven value fields);
* ``raw_lines``    -- the text of partner CSV uploads, one row per physical line;
* ``landed_files`` -- the object store listing of both roots;
* ``claim_amounts`` -- claims paid on a policy row in the year so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a landing catalog folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a landing catalog folder."""
    return spark.read.parquet(table_path(data_dir, name))


def policy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every landed snapshot line."""
    return read_table(spark, data_dir, "policy_rows")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of partner uploads."""
    return read_table(spark, data_dir, "raw_lines")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The object store listing."""
    return read_table(spark, data_dir, "landed_files")


def claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims paid for each landed policy row."""
    return read_table(spark, data_dir, "claim_amounts")
