"""Customer profiles that periods share, estimated from stored sketches.

Each snapshot leaves one theta sketch of limited size. Sketches can be united
and intersected, so any period is answered without reading a row again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions import normalized
from policyflow.functions.paths import folder_of

# 2^14 hashes, about 130 KB for each snapshot: errors of about 1 % of a union.
SKETCH_BITS = 14


def profile_sketches(valid: DataFrame) -> DataFrame:
    """(snapshot, sketch) of the distinct normalised profiles of valid rows."""
    columns = [normalized(c) if c in domain.TEXT_COLUMNS else F.col(c) for c in domain.PROFILE_KEYS]
    # The hash passes over nulls, so it is told where they are.
    profile = F.xxhash64(*[c.isNull() for c in columns], *columns)
    return valid.groupBy(folder_of("source_file").alias("snapshot")).agg(F.theta_sketch_agg(profile, SKETCH_BITS).alias("sketch"))


def period_sketches(sketches: DataFrame, snapshots: DataFrame, length: int) -> DataFrame:
    """(from, to, sketch) of every run of ``length`` successive ``snapshots``."""
    # One row per snapshot.
    days = snapshots.select("snapshot", F.row_number().over(Window.orderBy("snapshot")).alias("day"))
    runs = days.select("snapshot", F.explode(F.sequence(F.col("day") - (length - 1), F.col("day"))).alias("first"))
    return (
        runs.join(sketches, "snapshot", "left")
        .groupBy("first")
        .agg(F.min("snapshot").alias("from"), F.max("snapshot").alias("to"), F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == length)
        .select("from", "to", "sketch")
    )


def shared_profiles(periods: DataFrame) -> DataFrame:
    """For every two different periods the profiles of each and of both."""
    a, b = (periods.select(*[F.col(c).alias(f"{c}_{side}") for c in periods.columns]) for side in "ab")
    earlier = F.struct("from_a", "to_a") < F.struct("from_b", "to_b")

    def size(sketch: str | Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return a.join(b, earlier).select(
        "from_a", "to_a", "from_b", "to_b",
        size("sketch_a").alias("profiles_a"),
        size("sketch_b").alias("profiles_b"),
        size(F.theta_intersection("sketch_a", "sketch_b")).alias("shared_profiles"),
    )
