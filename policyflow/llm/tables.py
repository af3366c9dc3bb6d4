"""Reading the tables that the training-data jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.session import stage

# One word: a run of characters other than space and the controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null as the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def bucket_of_id(modulus: int, name: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo ``modulus``: which rows are held out."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % modulus


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents and the name of a column that tells their rows apart: doc_id, or
    a new number where ids repeat or are null."""
    if docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null").isEmpty():
        return docs, "doc_id"
    name = "row"
    while name in docs.columns:
        name += "_"
    return stage(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents"), name
