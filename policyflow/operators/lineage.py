"""Policies followed from one daily snapshot to the next, without a policy key.

Rows of two successive snapshots are paired one to one. Rows that stayed the
same are paired first, all days at once: a record's copies are numbered in each
snapshot, and equal numbers on successive days are one policy. Such a run of
days counts as one from then on. Only where runs begin and end are rows left
over, and these few are paired in further rounds that overlook one or two
values each. So all rows are shuffled twice, whatever the number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions.paths import folder_of
from policyflow.operators.keys import MAX_BROADCAST_FILES, position_parts, with_positions
from policyflow.operators.ranking import ROWS_PER_TASK, with_place
from policyflow.session import stage

# What each round after the first overlooks.
OVERLOOKED = [[c] for c in domain.VALUE_COLUMNS] + [["charges", c] for c in domain.VALUE_COLUMNS if c != "charges"]


def with_days(rows: DataFrame) -> DataFrame:
    """Add ``day``: the number of the row's snapshot, from 0 in order of name."""
    # One row per file, so folder names are cut out and put in order there.
    files = rows.select("source_file").distinct().withColumn("_snapshot", folder_of("source_file"))
    order = Window.orderBy("_snapshot")
    days = stage(files.select("source_file", (F.dense_rank().over(order) - 1).alias("day")), "days")
    return rows.join(F.broadcast(days) if days.count() <= MAX_BROADCAST_FILES else days, "source_file")


def with_file_days(positioned: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add ``day`` to rows that have a position, from the table of their files."""
    days = with_days(ranks).select("_file_rank", "day")
    few = F.broadcast(days) if days.count() <= MAX_BROADCAST_FILES else days
    return positioned.withColumn("_file_rank", position_parts(F.col("_pos"))[0]).join(few, "_file_rank").drop("_file_rank")


def unchanged_runs(rows: DataFrame, most: int = ROWS_PER_TASK, total: int | None = None) -> DataFrame:
    """Pair equal rows of successive days. Adds ``previous``, the position of the
    partner the day before; ``run``, that of the first row of the unbroken run;
    and ``goes_on``, whether there is a partner the day after."""
    # One number tells most records apart, so rows sort by it faster than by their values.
    record = ["_record", *domain.VALUE_COLUMNS]
    rows = rows.withColumn("_record", F.xxhash64(*domain.VALUE_COLUMNS))
    copies = with_place(rows, [*record, "day"], ["_pos"], "copy", most, total)
    # One row per day at most.
    same = Window.partitionBy(*record, "copy").orderBy("day")
    before = F.lag(F.struct("day", "_pos")).over(same)
    found = copies.withColumn("_before", before).withColumn(
        "goes_on", F.coalesce(F.lead("day").over(same) == F.col("day") + 1, F.lit(False))
    )
    found = found.withColumn("previous", F.when(F.col("_before.day") == F.col("day") - 1, F.col("_before._pos")))
    start = F.when(F.col("previous").isNull(), F.col("_pos"))
    so_far = same.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return found.withColumn("run", F.last(start, ignorenulls=True).over(so_far)).drop("_before", "_record", "copy")


def changed_pairs(runs: DataFrame, rounds: Sequence[Sequence[str]] = OVERLOOKED, most: int = ROWS_PER_TASK) -> DataFrame:
    """Pair what is left between successive days: (run, previous, earlier_run), where
    ``run`` begins with a row whose partner is the last row of ``earlier_run``."""
    last_day = runs.agg(F.max("day")).first()[0] or 0
    columns = [*domain.VALUE_COLUMNS, "_pos", "run"]
    begun = runs.where(F.col("previous").isNull() & (F.col("day") > 0)).select("day", F.lit(True).alias("is_new"), *columns)
    ended = runs.where(~F.col("goes_on") & (F.col("day") < last_day))
    left = stage(begun.unionByName(ended.select((F.col("day") + 1).alias("day"), F.lit(False).alias("is_new"), *columns)), "unpaired")
    total = left.count()
    pairs = []
    for overlooked in rounds:
        key = ["day", *[c for c in domain.VALUE_COLUMNS if c not in overlooked]]
        placed = with_place(left, [*key, "is_new"], ["charges", "_pos"], "place", most, total)
        # Two rows at most: an earlier one and a new one.
        both = Window.partitionBy(*key, "place")
        earlier = F.min(F.when(~F.col("is_new"), F.struct("_pos", "run"))).over(both)
        paired = F.min("is_new").over(both) != F.max("is_new").over(both)
        # Only rows without a partner go on to the next round.
        done = stage(placed.select("day", "is_new", *columns, earlier.alias("earlier"), paired.alias("paired")), "paired")
        pairs.append(done.where("is_new and paired").select("run", F.col("earlier._pos").alias("previous"), F.col("earlier.run").alias("earlier_run")))
        left = done.where("not paired").select("day", "is_new", *columns)
    return reduce(DataFrame.unionByName, pairs)


def first_runs(pairs: DataFrame, days: int) -> DataFrame:
    """Add ``first_run``, the run that a policy began with, to each pair of runs.

    Every step doubles the number of runs looked back, so a few are enough for
    any number of days.
    """
    known = stage(pairs.withColumn("first_run", F.col("earlier_run")).drop("earlier_run"), "runs")
    for _ in range(max(days - 2, 0).bit_length()):
        further = known.select(F.col("run").alias("first_run"), F.col("first_run").alias("_further"))
        known = known.join(further, "first_run", "left").withColumn("first_run", F.coalesce("_further", "first_run"))
        known = stage(known.drop("_further"), "runs")
    return known


def with_row_names(df: DataFrame, ranks: DataFrame, names: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace positions by the file and line they stand for: ``names`` maps each
    position column to the names of these two."""
    few = F.broadcast(ranks) if ranks.count() <= MAX_BROADCAST_FILES else ranks
    for column, (file, line) in names.items():
        rank, number = position_parts(F.col(column))
        named = few.select(F.col("_file_rank"), F.col("source_file").alias(file))
        df = df.withColumn("_file_rank", rank).join(named, "_file_rank", "left").withColumn(line, number).drop("_file_rank", column)
    return df


def policy_lineage(rows: DataFrame, most: int = ROWS_PER_TASK) -> DataFrame:
    """One row per policy row: its partner in the snapshot before, null if there is
    none, and the first row of its policy.

    Groups of equal rows that exceed ``most`` are numbered by several tasks.
    """
    positioned, ranks = with_positions(rows.select(*domain.ROW_KEY, *domain.VALUE_COLUMNS))
    dated = with_file_days(positioned.drop(*domain.ROW_KEY), ranks)
    runs = stage(unchanged_runs(dated, most, rows.count()), "runs")
    days = (runs.agg(F.max("day")).first()[0] or 0) + 1
    links = first_runs(changed_pairs(runs, most=most), days).withColumnRenamed("previous", "_changed")
    begins: Column = F.col("_pos") == F.col("run")
    found = runs.select("_pos", "run", "previous").join(links, "run", "left").select(
        "_pos",
        F.when(begins, F.col("_changed")).otherwise(F.col("previous")).alias("_previous"),
        F.coalesce("first_run", "run").alias("_policy"),
    )
    named = {"_pos": ("source_file", "line_no"), "_previous": ("previous_file", "previous_line"), "_policy": ("policy_file", "policy_line")}
    return with_row_names(found, ranks, named)
