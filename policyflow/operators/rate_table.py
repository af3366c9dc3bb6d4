"""Premiums by every combination of attributes, safe to publish.

Cells of few rows are hidden. Since totals are published as well, a hidden cell
could be worked out if it were the only one of its line. More cells are hidden
until every line with hidden cells has at least two of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.session import stage

DIMENSIONS = ["region", "age_group", "smoker", "bmi_category"]
MIN_ROWS = 5


def lines_of_cells(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each cell once for every line it lies in: for each dimension the line that
    splits the same total by it. ``line`` names the dimension and the total."""
    lines = [
        F.struct(F.lit(split).alias("split"), *[(F.lit(None).cast("string") if c == split else F.col(c)).alias(c) for c in dimensions])
        for split in dimensions
    ]
    return cells.select("*", F.explode(F.array(*lines)).alias("line"))


def hide_more(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """One round: every line with exactly one hidden cell has its smallest shown
    cell hidden, too. ``more`` tells which cells are new."""
    shown = F.when(~F.col("hidden"), F.struct("rows", *dimensions))
    picked = (
        lines_of_cells(cells, dimensions)
        .groupBy("line")
        .agg(F.count_if("hidden").alias("hidden"), F.min(shown).alias("cell"))
        .where("hidden = 1 and cell is not null")
        .select("cell.*")
        .distinct()
    )
    same = " AND ".join(f"c.{d} <=> p.{d}" for d in dimensions)
    marked = picked.select(*dimensions, F.lit(True).alias("picked")).alias("p")
    more = F.coalesce(F.col("p.picked"), F.lit(False))
    return cells.drop("more").alias("c").join(marked, F.expr(same), "left").select(
        *[F.col(f"c.{d}") for d in dimensions], "c.rows", "c.mean", (F.col("c.hidden") | more).alias("hidden"), more.alias("more")
    )


def rate_table(rows: DataFrame, dimensions: Sequence[str] = DIMENSIONS, min_rows: int = MIN_ROWS) -> DataFrame:
    """Number of policies and mean premium of every combination of ``dimensions``,
    null standing for all. Both are null where ``hidden`` is true."""
    cells = rows.cube(*dimensions).agg(F.count(F.lit(1)).alias("rows"), F.avg("charges").alias("mean"))
    # A cube over no rows still has a total.
    cells = stage(cells.where("rows > 0").withColumn("hidden", F.col("rows") < min_rows), "cells")
    while True:
        cells = stage(hide_more(cells, dimensions), "cells")
        if cells.where("more").isEmpty():
            break
    visible = {name: F.when(~F.col("hidden"), F.col(column)).alias(name) for name, column in (("policy_count", "rows"), ("avg_charges", "mean"))}
    return cells.select(*dimensions, *visible.values(), "hidden")
