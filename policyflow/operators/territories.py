"""Misspelt territory names and the names they most likely stand for.

Two names are neighbours if one edit turns one into the other. Each name gives
a few keys, and neighbours are found where keys meet: names that differ in one
character are equal without it, names with two characters swapped are equal
once those are sorted, and a name with a character too many becomes the other
without it. No pairs of all names are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.functions import normalized
from policyflow.operators.keys import lookup
from policyflow.session import stage


def without(name: Column, at: Column) -> Column:
    """The name without its character ``at``, counted from 1."""
    return F.concat(F.substr(name, F.lit(1), at - 1), F.substr(name, at + 1))


def swapped_or_not(name: Column, at: Column) -> Column:
    """The name with its characters ``at`` and ``at + 1`` in order."""
    pair = F.array_sort(F.array(F.substr(name, at, F.lit(1)), F.substr(name, at + 1, F.lit(1))))
    return F.concat(F.substr(name, F.lit(1), at - 1), F.array_join(pair, ""), F.substr(name, at + 2))


def preferred_neighbours(names: DataFrame) -> DataFrame:
    """(region_name, rows, target): the name with the most rows among itself and
    its neighbours; of equal ones the first by code points."""
    worth = names.withColumn("worth", F.struct((-F.col("rows")).alias("less"), F.col("region_name").alias("name")))
    places = worth.withColumn("at", F.explode(F.sequence(F.lit(1), F.greatest(F.length("region_name"), F.lit(1)))))
    name, at = F.col("region_name"), F.col("at")
    shorter = stage(places.where(F.length(name) > 0).withColumn("short", without(name, at)), "shorter-names")

    # Names that share such a key are all neighbours of each other.
    last = F.length(name) == at
    keys = F.array(
        F.struct(F.lit("replaced").alias("kind"), F.col("short").alias("key")),
        F.struct(F.when(~last, F.lit("swapped")).alias("kind"), swapped_or_not(name, at).alias("key")),
    )
    alike = shorter.select("region_name", "worth", "at", F.explode(keys).alias("same")).where("same.kind is not null")
    best = F.min("worth").over(Window.partitionBy("same", "at"))
    found = [alike.select("region_name", best.alias("worth"))]

    # A name and one that has a character more.
    known = worth.select(F.col("region_name").alias("short"), F.col("worth").alias("short_worth"))
    pairs = shorter.select("region_name", "worth", "short").distinct().join(known, "short")
    found += [
        pairs.select("region_name", F.col("short_worth").alias("worth")),
        pairs.select(F.col("short").alias("region_name"), "worth"),
        worth.select("region_name", "worth"),
    ]
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    chosen = everything.groupBy("region_name").agg(F.min("worth").alias("worth"))
    return names.join(chosen.select("region_name", F.col("worth.name").alias("target")), "region_name")


def canonical_names(rows: DataFrame) -> DataFrame:
    """Each normalised region name with its number of rows and the name that is
    reached by going to the preferred neighbour again and again."""
    names = rows.where("region is not null").groupBy(normalized("region").alias("region_name")).agg(F.count(F.lit(1)).alias("rows"))
    found = stage(preferred_neighbours(stage(names, "names")), "neighbours")
    # Each step doubles the length of the path that is taken.
    while True:
        onward = found.select(F.col("region_name").alias("target"), F.col("target").alias("next"))
        moved = stage(lookup(found, onward, [("target", "target")], ["next"], salt_cols=["region_name"]), "neighbours")
        found = moved.drop("target").withColumnRenamed("next", "target")
        if moved.where("next != target").isEmpty():
            return found.select("region_name", "rows", F.col("target").alias("canonical_name"))
