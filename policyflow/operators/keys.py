"""Gap-free surrogate keys and skew-aware key lookups.

``with_gapless_ids`` gives the same ids as ``row_number() OVER (ORDER BY g, p)``
without sending every row to one task, however skewed the groups are.

``lookup`` left-joins rows to a dimension that is unique on its keys. Keys
that hold many rows (a form-default profile, a dominant territory) are salted:
their rows spread over several join partitions and the matching dimension row
is replicated to each. A hot key holds over a million rows, so the list of them
is short enough to broadcast; the dimension itself is broadcast only after counting
it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.operators.ranking import with_rank
from policyflow.session import stage

LINE_BITS = 32
# Above this many distinct files (about 120 MB of names and ranks) the
# file-rank table is joined by shuffle rather than broadcast; adaptive
# execution then splits a skewed file's partition.
MAX_BROADCAST_FILES = 1_000_000
# Dimensions up to this many rows are broadcast to the lookup's tasks.
MAX_BROADCAST_DIM_ROWS = 500_000
# A key with more rows than this is salted over several join partitions.
ROWS_PER_SPLIT = 1_000_000


def file_ranks(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """(file_col, _file_rank): each distinct file's 1-based rank in byte order.

    One row per file, so the global ordering window is over a small table.
    """
    files = rows.select(file_col).distinct()
    return files.withColumn("_file_rank", F.row_number().over(Window.orderBy(file_col)).cast("bigint"))


def with_positions(
    rows: DataFrame, file_col: str = "source_file", line_col: str = "line_no", pos_col: str = "_pos"
) -> tuple[DataFrame, DataFrame]:
    """Add a bigint ``pos_col`` ordered exactly like (file_col, line_col).

    The file's rank sits in the high bits and the line number in the low 32
    bits, so "first row" becomes ``min(pos)``, which Spark aggregates with a
    hash aggregate and a map-side partial combine. A line number outside
    [0, 2^32) fails the query. Returns (rows with position, file-rank table).
    The file-rank table is broadcast only after counting it.
    """
    # Written once, since callers join it again to get names back.
    ranks = stage(file_ranks(rows, file_col), "file-ranks")
    side = F.broadcast(ranks) if ranks.count() <= MAX_BROADCAST_FILES else ranks
    positioned = rows.join(side, file_col).withColumn(pos_col, position("_file_rank", line_col)).drop("_file_rank")
    return positioned, ranks


def position(rank_col: str, line_col: str) -> Column:
    """The position of a line in the file with this rank."""
    line = F.col(line_col).cast("bigint")
    checked = F.when((line >= 0) & (line < F.lit(1 << LINE_BITS)), line).otherwise(
        F.raise_error(F.concat(F.lit("line number out of range: "), line.cast("string")))
    )
    return F.shiftleft(F.col(rank_col), LINE_BITS) + checked


def position_parts(pos: Column) -> tuple[Column, Column]:
    """(file rank, line number) of a position from :func:`with_positions`."""
    return F.shiftright(pos, LINE_BITS), pos.bitwiseAND(F.lit((1 << LINE_BITS) - 1))


def with_gapless_ids(df: DataFrame, group_col: str, pos_col: str, id_col: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in (group_col, pos_col) order.

    (group_col, pos_col) must be unique. Rows are ordered in one pass, whatever
    their number per group (see :func:`policyflow.operators.ranking.with_rank`).
    """
    ranked = with_rank(df, [group_col, pos_col], "_rank")
    return ranked.withColumn(id_col, (F.col("_rank") + F.lit(start)).cast("bigint")).drop("_rank")


def key_condition(left: str, right: str, keys: Sequence[tuple[str, str]], null_safe: bool) -> Column:
    cond = None
    for lk, rk in keys:
        lc, rc = F.col(f"{left}.{lk}"), F.col(f"{right}.{rk}")
        c = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = c if cond is None else cond & c
    return cond


def hot_keys(
    weights: DataFrame,
    keys: Sequence[str],
    weight_col: str = "row_count",
    rows_per_split: int = 1_000_000,
) -> DataFrame:
    """The keys whose row count exceeds ``rows_per_split``, each with the number of
    join partitions its rows should spread over. There is less than one such key
    for each ``rows_per_split`` rows, so the list is small beside the data."""
    splits = F.ceil(F.col(weight_col) / F.lit(rows_per_split)).cast("int")
    return weights.where(F.col(weight_col) > rows_per_split).select(*keys, splits.alias("_splits"))


def lookup(
    rows: DataFrame,
    dim: DataFrame,
    keys: Sequence[tuple[str, str]],
    values: Sequence[str],
    weights: DataFrame | None = None,
    weight_col: str = "row_count",
    null_safe: bool = True,
    salt_cols: Sequence[str] = ("source_file", "line_no"),
    rows_per_split: int | None = None,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``dim`` on ``keys`` [(row column, dim column)] and add
    ``values`` from ``dim``. ``dim`` must be unique on its key columns.

    A dimension of at most ``max_broadcast_rows`` rows (counted first; cheap
    for a staged Parquet dimension) is broadcast, so the rows are not shuffled
    and skew does not matter. A larger one is joined by shuffle with salting:
    ``weights`` gives row counts per dim key (columns named as the dim keys plus
    ``weight_col``), or they are counted from ``rows``; keys with more than
    ``rows_per_split`` rows spread over several partitions. Rows with no match
    get nulls. Unset limits take :data:`MAX_BROADCAST_DIM_ROWS` and
    :data:`ROWS_PER_SPLIT`.
    """
    rows_per_split = ROWS_PER_SPLIT if rows_per_split is None else rows_per_split
    max_broadcast_rows = MAX_BROADCAST_DIM_ROWS if max_broadcast_rows is None else max_broadcast_rows
    row_keys = [k for k, _ in keys]
    dim_keys = [k for _, k in keys]
    dim_cols = list(dict.fromkeys(dim_keys + list(values)))
    if dim.count() <= max_broadcast_rows:
        small = F.broadcast(dim.select(*dim_cols)).alias("y")
        return (
            rows.alias("x")
            .join(small, key_condition("x", "y", keys, null_safe), "left")
            .select("x.*", *[F.col(f"y.{v}") for v in values])
        )
    if weights is None:
        weights = rows.groupBy(*row_keys).agg(F.count(F.lit(1)).alias(weight_col))
        weights = weights.toDF(*dim_keys, weight_col)
    hot = F.broadcast(hot_keys(weights, dim_keys, weight_col, rows_per_split))

    salted_rows = (
        rows.alias("r")
        .join(hot.alias("h"), key_condition("r", "h", keys, null_safe), "left")
        .select(
            "r.*",
            F.pmod(F.xxhash64(*[F.col(f"r.{c}") for c in salt_cols]), F.coalesce(F.col("h._splits"), F.lit(1))).alias(
                "_salt"
            ),
        )
    )
    salted_dim = (
        dim.select(*dim_cols)
        .alias("d")
        .join(hot.alias("h"), key_condition("d", "h", [(k, k) for k in dim_keys], null_safe), "left")
        .select(
            *[F.col(f"d.{c}") for c in dim_cols],
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("h._splits"), F.lit(1)) - F.lit(1))).alias("_salt"),
        )
    )
    cond = key_condition("x", "y", keys, null_safe) & (F.col("x._salt") == F.col("y._salt"))
    # Each task keeps its part of the dimension in memory, so the rows need no sorting.
    return (
        salted_rows.alias("x")
        .join(salted_dim.hint("shuffle_hash").alias("y"), cond, "left")
        .select("x.*", *[F.col(f"y.{v}") for v in values])
        .drop("_salt")
    )
