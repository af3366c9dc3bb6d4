"""Global row order without a single-task sort.

Rows are cut into ordered ranges by their sort key, sorted inside each range
and written once to the shared work folder with their place in the range. The
only globally ordered table has one row per range, so a row's rank is its
place plus the rows of earlier ranges. A key that holds many rows is spread as
soon as the sort columns together tell its rows apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.session import stage

# monotonically_increasing_id keeps the partition above these bits and the
# row's place in the partition below them.
PLACE_BITS = 33
# Groups of more rows than this are numbered by several tasks.
ROWS_PER_TASK = 5_000_000
# Buckets that groups are dealt to, to find large ones without counting each group.
BUCKETS = 1 << 12


def with_rank(df: DataFrame, order: Sequence[str], rank_col: str, total_col: str | None = None) -> DataFrame:
    """Add ``rank_col``: 0, 1, 2, ... in ascending order of the columns ``order``.

    ``total_col``, if named, holds the number of all rows. Rows that tie on all
    sort columns get distinct ranks in no promised order.
    """
    ranked = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stage(ranked.withColumn("_seq", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_seq", PLACE_BITS)
    ranges = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sort: bounded by the shuffle partitions.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = ranges.select(
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_n").over(everything).alias("_range_total"),
    )
    place = F.col("_seq").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    out = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    out = out.withColumn(rank_col, F.col("_start") + place)
    if total_col:
        out = out.withColumn(total_col, F.col("_range_total"))
    return out.drop("_part", "_seq", "_start", "_range_total")


def with_place(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    place_col: str,
    most: int = ROWS_PER_TASK,
    total: int | None = None,
) -> DataFrame:
    """Add ``place_col``: 0, 1, 2, ... within each group, in ascending order of
    ``order``, which should tell a group's rows apart. Nulls form a group, and so
    does NaN.

    One task numbers a group, unless it has more than ``most`` rows. There is less
    than one such group for each ``most`` rows, so their list is broadcast; their
    rows are ordered by range. ``total`` is the number of all rows, if it is known.
    """
    window = Window.partitionBy(*group).orderBy(*order)

    def numbered(df: DataFrame) -> DataFrame:
        return df.withColumn(place_col, (F.row_number().over(window) - 1).cast("bigint"))

    if (rows.count() if total is None else total) <= most:
        return numbered(rows)
    # A large group makes its bucket large, so groups are counted in such buckets only.
    bucket = F.pmod(F.xxhash64(*group), F.lit(BUCKETS))
    sizes = rows.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    crowded = [r["_bucket"] for r in sizes.where(F.col("_n") > most).collect()]
    if not crowded:
        return numbered(rows)
    counts = rows.where(bucket.isin(crowded)).groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    hot = stage(counts.where(F.col("_n") > most).select(*group), "large-groups")
    if hot.isEmpty():
        return numbered(rows)

    def same_group(a: str, b: str):
        return F.expr(" AND ".join(f"{a}.{column} <=> {b}.{column}" for column in group))

    few = F.broadcast(hot).alias("h")
    ranked = with_rank(rows.alias("r").join(few, same_group("r", "h"), "left_semi"), [*group, *order], "_rank")
    firsts = F.broadcast(ranked.groupBy(*group).agg(F.min("_rank").alias("_first"))).alias("f")
    placed = ranked.alias("r").join(firsts, same_group("r", "f")).select("r.*", (F.col("_rank") - F.col("_first")).alias(place_col))
    rest = numbered(rows.alias("r").join(few, same_group("r", "h"), "left_anti"))
    return rest.unionByName(placed.drop("_rank"))
