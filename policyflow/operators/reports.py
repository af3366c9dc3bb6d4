"""Premium reports over valid rows and over the loaded warehouse tables.

Every report is a grouped aggregate with a small result: Spark aggregates each
map task's rows before the shuffle, so a territory holding a third of the book
costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.functions import normalized
from policyflow.functions.paths import folder_of

AVG_DECIMALS = 2


def premium_summary(df: DataFrame, *keys) -> DataFrame:
    """Average premium (rounded half-up to cents) and row count per group."""
    return df.groupBy(*keys).agg(
        F.round(F.avg("charges"), AVG_DECIMALS).alias("avg_charges"),
        F.count(F.lit(1)).alias("policy_count"),
    )


def avg_charges_by_region(valid_rows: DataFrame) -> DataFrame:
    """Average premium and policy count per normalised region, highest average
    first, ties by region name. ``valid_rows`` may be raw or normalised."""
    rows = valid_rows.select(normalized("region").alias("region_name"), "charges")
    return premium_summary(rows, "region_name").orderBy(F.col("avg_charges").desc(), F.col("region_name"))


def region_charges_by_snapshot(valid_rows: DataFrame) -> DataFrame:
    """The region report for every snapshot folder at once."""
    rows = valid_rows.select(
        folder_of("source_file").alias("snapshot"), normalized("region").alias("region_name"), "charges"
    )
    return premium_summary(rows, "snapshot", "region_name")


def charges_by_age_group_and_smoker(processed: DataFrame) -> DataFrame:
    """Average premium and count per age group and normalised smoker text."""
    return premium_summary(processed, "age_group", "smoker")


def bmi_category_mix_by_region(processed: DataFrame) -> DataFrame:
    """Count per (region, bmi_category) and its share of the region's rows."""
    counts = processed.groupBy(F.col("region").alias("region_name"), "bmi_category").agg(
        F.count(F.lit(1)).alias("policy_count")
    )
    # The window runs over the small aggregate, one partition per region.
    per_region = Window.partitionBy("region_name")
    return counts.withColumn("share", F.col("policy_count") / F.sum("policy_count").over(per_region))


def risk_by_age_and_bmi_band(processed: DataFrame) -> DataFrame:
    """Mean risk score (unrounded) and count per age group and BMI class."""
    return processed.groupBy("age_group", "bmi_category").agg(
        F.avg("risk_score").alias("avg_risk"), F.count(F.lit(1)).alias("policy_count")
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_region_join(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Facts with their region name; facts without a region drop out.

    The region dimension is tiny next to the facts; adaptive execution turns
    this into a broadcast join once it has measured it.
    """
    return facts.join(regions.select("region_id", "region_name"), "region_id", "inner").select(
        "claim_id", "region_name", "charges"
    )


def region_report_from_tables(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Average premium and fact count per region name, from the warehouse tables.

    Facts are first reduced to one row per region_id, so the join sees only
    the distinct keys.
    """
    per_region = facts.groupBy("region_id").agg(
        F.sum("charges").alias("_sum"), F.count("charges").alias("_n"), F.count(F.lit(1)).alias("_rows")
    )
    joined = per_region.join(regions.select("region_id", "region_name"), "region_id", "inner")
    return joined.groupBy("region_name").agg(
        F.round(F.sum("_sum") / F.sum("_n"), AVG_DECIMALS).alias("avg_charges"),
        F.sum("_rows").alias("policy_count"),
    )


def top_profiles_by_policy_count(facts: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most facts (ties to smaller id), ranked 1..k."""
    counts = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("fact_count")
    )
    top = counts.orderBy(F.col("fact_count").desc(), F.col("customer_id")).limit(k)
    # ``top`` holds at most k rows.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("fact_count").desc(), F.col("customer_id"))).cast("int")
    )
    profiles = customers.select("customer_id", "age", "sex", "bmi", "smoker", "children")
    return profiles.join(F.broadcast(ranked), "customer_id").select(
        "rank", "customer_id", "age", "sex", "bmi", "smoker", "children", "fact_count"
    )
