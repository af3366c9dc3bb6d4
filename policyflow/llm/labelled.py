"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.llm.tables import text_or_empty


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """(text, label, part, weight) of at most ``rows`` labelled documents.

    Up to half of the sample has the rarer label. The weights, one on average,
    give both labels the shares that they have among all usable documents.
    ``usable`` says which ids may be learned from; rows are drawn by a hash of
    the id, and ``part`` is a number from 0 to 9 to hold some of them back.
    """
    marked = labels.where(usable & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    draw = F.xxhash64("doc_id", F.lit(label))
    drawn = [marked.where(F.col("label") == k).orderBy(draw).limit(rows // 2) for k in (0, 1)]
    totals = {r.label: r.n for r in marked.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    taken = {k: min(n, rows // 2) for k, n in totals.items()}
    share = sum(taken.values()) / max(1, sum(totals.values()))
    weights = [share * totals[k] / taken[k] if taken.get(k) else 1.0 for k in (0, 1)]
    weight = F.when(F.col("label") == 1, weights[1]).otherwise(weights[0])
    chosen = drawn[0].unionByName(drawn[1]).select("doc_id", "label", F.pmod(draw, F.lit(10)).alias("part"), weight.alias("weight"))
    # At most ``rows`` small rows, so a broadcast is safe.
    return docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id").drop("doc_id")
