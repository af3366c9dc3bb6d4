"""Premium curves and distributions."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.functions import normalized
from policyflow.functions.paths import folder_of
from policyflow.operators.lineage import with_days
from policyflow.operators.validate import validate_policies

# Ranges of premiums for each doubling: what one task adds up of a large region.
RANGES = 1024


def pooled(points: Iterable[tuple[float, float]]) -> list[float]:
    """The closest values to ``points`` (weight, total) that never fall, one for each.

    A point whose mean is below that of the block before joins that block.
    """
    blocks: list[list[float]] = []  # weight, total, points
    for weight, total in points:
        blocks.append([weight, total, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            joined = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], joined, strict=True)]
    return [total / weight for weight, total, size in blocks for _ in range(int(size))]


def monotone_premium_by_age(processed: DataFrame) -> DataFrame:
    """The premium by age that is closest to the rows' premiums, by least squares, and
    never falls as age rises. Rows with an infinite premium are left out."""
    ages = (
        processed.where(F.abs("charges") < float("inf"))
        .groupBy("age")
        .agg(F.count(F.lit(1)).alias("policy_count"), F.sum("charges").alias("total"))
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("age")
        group["avg_charges"] = group["total"] / group["policy_count"]
        group["fitted_charges"] = pooled(zip(group["policy_count"], group["total"], strict=True))
        return group[["age", "policy_count", "avg_charges", "fitted_charges"]]

    # One row per age of at most 120.
    return ages.groupBy().applyInPandas(fit, "age int, policy_count long, avg_charges double, fitted_charges double")


def premium_drift(rows: DataFrame) -> DataFrame:
    """For each region and snapshot the largest distance between the cumulative
    distributions of its valid rows' premiums and those of the snapshot before.

    Premiums are counted by value first. A region is then added up range by range,
    each starting from the sums of the lower ranges.
    """
    dated = with_days(rows)
    days = dated.select("day", folder_of("source_file").alias("snapshot")).distinct()
    counted = (
        validate_policies(dated)
        .groupBy(normalized("region").alias("region_name"), "day", "charges")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    none = F.lit(0).cast("bigint")
    # Every count stands for its own day and for the day before the next one.
    roles = F.array(
        F.struct(F.col("day"), F.col("n").alias("new"), none.alias("old")),
        F.struct((F.col("day") + 1).alias("day"), none.alias("new"), F.col("n").alias("old")),
    )
    place = F.rint(F.log2("charges") * RANGES).alias("range")
    both = counted.select("region_name", place, "charges", F.explode(roles).alias("r"))
    line = ["region_name", "day"]
    both = both.select("region_name", "range", "charges", "r.*").groupBy(*line, "range", "charges").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old")
    )
    ranges = both.groupBy(*line, "range").agg(F.sum("new").alias("range_new"), F.sum("old").alias("range_old"))
    lower = Window.partitionBy(*line).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*line)
    starts = ranges.select(
        *line,
        "range",
        *[F.coalesce(F.sum(f"range_{side}").over(lower), F.lit(0)).alias(f"lower_{side}") for side in ("new", "old")],
        *[F.sum(f"range_{side}").over(whole).alias(f"all_{side}") for side in ("new", "old")],
    ).where("all_new > 0 and all_old > 0")
    inside = Window.partitionBy(*line, "range").orderBy("charges")
    new, old = ((F.col(f"lower_{side}") + F.sum(side).over(inside)) / F.col(f"all_{side}") for side in ("new", "old"))
    drift = both.join(starts, [*line, "range"]).withColumn("apart", F.abs(new - old)).groupBy(*line).agg(F.max("apart").alias("drift"))
    previous = days.select((F.col("day") + 1).alias("day"), F.col("snapshot").alias("previous_snapshot"))
    return drift.join(days, "day").join(previous, "day").select("region_name", "snapshot", "previous_snapshot", "drift")
