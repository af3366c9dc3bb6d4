"""Data profiling of landed rows: repeats, book changes, untidy text, estimates.

A record is the seven raw value fields; grouping compares null to null and NaN
to NaN, and text exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions import normalized
from policyflow.functions.paths import folder_of

MAX_BROADCAST_SNAPSHOTS = 100_000


def record_copies(rows: DataFrame, *extra_keys) -> DataFrame:
    """Copies of each record (optionally per extra key such as the snapshot)."""
    return rows.groupBy(*extra_keys, *domain.VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_policy_records(rows: DataFrame) -> DataFrame:
    """Records occurring at least twice, with their number of copies."""
    return record_copies(rows).where(F.col("copies") >= 2)


def book_changes_between_snapshots(rows: DataFrame) -> DataFrame:
    """Per snapshot: rows, records added and removed against the previous snapshot.

    With c_S(r) copies of record r in snapshot S and P the previous snapshot
    in folder-name order: added = sum max(0, c_S - c_P), removed = sum
    max(0, c_P - c_S). Each snapshot's record counts are emitted once as its
    own and once as its successor's previous counts, then summed per
    (snapshot, record); no outer join is needed.
    """
    counts = record_copies(rows.withColumn("snapshot", folder_of("source_file")), "snapshot")
    # One row per snapshot folder, from the file-name column alone: small,
    # ordered globally.
    snapshots = rows.select(folder_of("source_file").alias("snapshot")).distinct()
    order = Window.orderBy("snapshot")
    chain = snapshots.select(
        "snapshot",
        F.lag("snapshot").over(order).alias("previous_snapshot"),
        F.lead("snapshot").over(order).alias("next_snapshot"),
    )
    # Daily folders: a small table, broadcast once its size is known.
    if chain.count() <= MAX_BROADCAST_SNAPSHOTS:
        chain = F.broadcast(chain)
    current = counts.select("snapshot", *domain.VALUE_COLUMNS, F.col("copies").alias("cur"), F.lit(0).cast("bigint").alias("prev"))
    carried = (
        counts.join(chain.select("snapshot", "next_snapshot"), "snapshot")
        .where(F.col("next_snapshot").isNotNull())
        .select(
            F.col("next_snapshot").alias("snapshot"),
            *domain.VALUE_COLUMNS,
            F.lit(0).cast("bigint").alias("cur"),
            F.col("copies").alias("prev"),
        )
    )
    per_record = current.unionByName(carried).groupBy("snapshot", *domain.VALUE_COLUMNS).agg(
        F.sum("cur").alias("cur"), F.sum("prev").alias("prev")
    )
    per_snapshot = per_record.groupBy("snapshot").agg(
        F.sum("cur").alias("rows"),
        F.sum(F.greatest(F.col("cur") - F.col("prev"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("prev") - F.col("cur"), F.lit(0))).alias("removed"),
    )
    return per_snapshot.join(chain.select("snapshot", "previous_snapshot"), "snapshot").select(
        "snapshot",
        "previous_snapshot",
        F.col("rows").cast("bigint"),
        F.col("added").cast("bigint"),
        F.col("removed").cast("bigint"),
    )


def region_spelling_variants(rows: DataFrame) -> DataFrame:
    """Each distinct raw region text with its normalised name and row count."""
    return (
        rows.where(F.col("region").isNotNull())
        .groupBy(F.col("region").alias("raw_region"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_region", normalized("raw_region").alias("region_name"), "rows")
    )


def untidy_text_profile(rows: DataFrame, columns: Sequence[str] = domain.TEXT_COLUMNS) -> DataFrame:
    """Per text column: null rows, rows normalisation changes, distinct raw and
    distinct normalised texts.

    The columns are unpivoted and reduced to one row per (column, raw text)
    first; the distinct counts then run over that small table.
    """
    parts = ", ".join(f"'{c}', {c}" for c in columns)
    spellings = (
        rows.selectExpr(f"stack({len(columns)}, {parts}) AS (column_name, raw)")
        .groupBy("column_name", "raw")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", normalized("raw"))
    )
    found = spellings.groupBy("column_name").agg(
        F.sum(F.when(F.col("raw").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.col("raw") != F.col("norm"), F.col("n"))).alias("untidy_rows"),
        F.count("raw").alias("distinct_raw"),
        F.countDistinct("norm").alias("distinct_normalised"),
    )
    # An empty table has a row for each column, too.
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in found.columns[1:]]
    return names.join(found, "column_name", "left").select("column_name", *counts)


def approx_distinct_profiles(valid_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised profiles (HyperLogLog++) and exact valid rows
    per snapshot folder."""
    profile = F.struct(
        "age", normalized("sex").alias("sex"), "bmi", normalized("smoker").alias("smoker"), "children"
    )
    return valid_rows.groupBy(folder_of("source_file").alias("snapshot")).agg(
        F.approx_count_distinct(profile, rsd).cast("bigint").alias("approx_profiles"),
        F.count(F.lit(1)).alias("rows_valid"),
    )


def approx_charges_quantiles(processed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 premium and exact count per region.

    ``percentile_approx`` returns an actual value whose rank is within
    n/accuracy of the target; small groups are answered exactly.
    """
    q = F.percentile_approx("charges", [0.5, 0.9, 0.99], accuracy)
    return processed.groupBy(F.col("region").alias("region_name")).agg(
        q.alias("_q"), F.count(F.lit(1)).alias("policy_count")
    ).select(
        "region_name",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "policy_count",
    )
