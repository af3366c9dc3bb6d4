"""Customer and region dimensions with gap-free ids in first-seen order.

A customer is a demographic profile (age, sex, bmi, smoker, children) of
normalised values, nulls equal to nulls; region is not part of it and repeated
rows share one customer. First-seen order is (source_file, line_no) order.

Each row carries a bigint position ordered like (source_file, line_no), so a
profile's first row is a ``min`` that Spark hash-aggregates partially on the
map side: a profile holding a third of all rows still sends one row per map
task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.operators.keys import lookup, position_parts, with_gapless_ids, with_positions
from policyflow.operators.stamps import ntz_literal, parse_stamp


def first_seen(
    rows: DataFrame, keys: Sequence[str], extra: Sequence[str] = (), with_names: bool = True
) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal) with its first row's position
    (first_file_rank, first_line_no, and first_source_file unless
    ``with_names`` is false), the first row's ``extra`` values and row_count.

    ``extra`` columns must be fixed-width (numbers, timestamps) so that the
    whole aggregate stays a hash aggregate. Rows that already carry a ``_pos``
    column from :func:`with_positions` are used as they are.
    """
    if "_pos" in rows.columns and not with_names:
        positioned = rows
    else:
        positioned, ranks = with_positions(rows.drop("_pos"))
    agg = positioned.groupBy(*keys).agg(
        F.min("_pos").alias("_first"),
        F.count(F.lit(1)).alias("row_count"),
        *[F.min_by(c, "_pos").alias(c) for c in extra],
    )
    file_rank, line_no = position_parts(F.col("_first"))
    out = agg.select(*keys, file_rank.alias("first_file_rank"), line_no.alias("first_line_no"), *extra, "row_count")
    if with_names:
        names = ranks.select(F.col("source_file").alias("first_source_file"), F.col("_file_rank").alias("first_file_rank"))
        out = out.join(names, "first_file_rank")
    return out


DISTINCT_CUSTOMER_COLUMNS = domain.PROFILE_COLUMNS + ["ingestion_timestamp"]


def distinct_customers(processed: DataFrame) -> DataFrame:
    """Distinct (age, sex, age_group, bmi, bmi_category, smoker, children,
    ingestion_timestamp) of processed rows with their first position."""
    return first_seen(processed, DISTINCT_CUSTOMER_COLUMNS).select(
        *DISTINCT_CUSTOMER_COLUMNS, "first_source_file", "first_line_no"
    )


def distinct_regions(processed: DataFrame) -> DataFrame:
    """Distinct normalised regions with their first position."""
    return first_seen(processed, ["region"]).select("region", "first_source_file", "first_line_no")


def first_profiles(processed: DataFrame, ingestion_ts: datetime | None) -> DataFrame:
    """Each profile with the position, labels and stamp of its first row.

    Rows are first gathered by profile and labels, so only one row for each
    way a profile was labelled is left to compare.
    """
    stamped = processed.withColumn(
        "ingestion_ts", ntz_literal(ingestion_ts) if ingestion_ts else parse_stamp(F.col("ingestion_timestamp"))
    )
    labels = ["age_group", "bmi_category"]
    labelled = first_seen(stamped, [*domain.PROFILE_KEYS, *labels], ["ingestion_ts"], with_names=False)
    first = F.min(F.struct("first_file_rank", "first_line_no", *labels, "ingestion_ts")).alias("first")
    gathered = labelled.groupBy(*domain.PROFILE_KEYS).agg(first, F.sum("row_count").alias("row_count"))
    return gathered.select(*domain.PROFILE_KEYS, "first.*", "row_count")


def customer_profiles(processed: DataFrame, ingestion_ts: datetime | None = None) -> DataFrame:
    """The customer dimension plus each profile's ``row_count``.

    age_group and bmi_category are those of the profile's first row, and so is
    ``ingestion_ts`` unless a fixed value is passed.
    """
    firsts = first_profiles(processed, ingestion_ts)
    numbered = with_gapless_ids(firsts, "first_file_rank", "first_line_no", "customer_id")
    return numbered.select(
        "customer_id",
        "age",
        "age_group",
        "sex",
        "bmi",
        "bmi_category",
        "smoker",
        "children",
        "ingestion_ts",
        "row_count",
    )


def dim_customers(processed: DataFrame, ingestion_ts: datetime | None = None) -> DataFrame:
    """Customer dimension in warehouse column order, columns bound by name."""
    return customer_profiles(processed, ingestion_ts).drop("row_count")


def region_names(processed: DataFrame) -> DataFrame:
    """The region dimension plus each region's ``row_count``."""
    firsts = first_seen(processed, ["region"], with_names=False)
    numbered = with_gapless_ids(firsts, "first_file_rank", "first_line_no", "region_id")
    return numbered.select("region_id", F.col("region").alias("region_name"), "row_count")


def dim_regions(processed: DataFrame) -> DataFrame:
    return region_names(processed).drop("row_count")


def merge_customer_dimension(
    existing: DataFrame, processed: DataFrame, ingestion_ts: datetime | None = None
) -> DataFrame:
    """Append the profiles of ``processed`` that ``existing`` lacks.

    Existing customers keep their ids and values; new profiles get ids
    max+1, max+2, ... in order of their first row, with bands from that row.
    Merging the same rows again changes nothing.
    """
    keys = domain.PROFILE_KEYS
    firsts = first_profiles(processed, ingestion_ts)
    new = firsts.alias("n").join(
        existing.select(*keys).alias("e"),
        F.expr(" AND ".join(f"n.{k} <=> e.{k}" for k in keys)),
        "left_anti",
    )
    next_id = existing.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("m")).head()["m"] + 1
    numbered = with_gapless_ids(new, "first_file_rank", "first_line_no", "customer_id", start=int(next_id))
    appended = numbered.select(
        "customer_id",
        "age",
        "age_group",
        "sex",
        "bmi",
        "bmi_category",
        "smoker",
        "children",
        "ingestion_ts",
    )
    return existing.select(*domain.DIM_CUSTOMERS_SCHEMA.fieldNames()).unionByName(appended)


def attach_customer_id(
    rows: DataFrame, customers: DataFrame, weights: DataFrame | None = None
) -> DataFrame:
    """Left match on the five profile fields, nulls equal, bmi exact."""
    keys = [(k, k) for k in domain.PROFILE_KEYS]
    if weights is None and "row_count" in customers.columns:
        weights = customers.select(*domain.PROFILE_KEYS, "row_count")
    return lookup(rows, customers, keys, ["customer_id"], weights=weights)


def attach_region_id(rows: DataFrame, regions: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Left match of the normalised region to ``region_name``, exact."""
    if weights is None and "row_count" in regions.columns:
        weights = regions.select("region_name", "row_count")
    return lookup(rows, regions, [("region", "region_name")], ["region_id"], weights=weights, null_safe=False)
