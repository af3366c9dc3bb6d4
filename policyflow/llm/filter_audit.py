"""How filters for documents overlap, and what each costs in any order.

A filter that runs early seems to remove much, one that runs late little. The
audit tells them apart: for every order of the filters and every step it
counts what is kept, what the step removes, what it would have removed had it
come first, and what no other filter catches.

Each filter's failures are kept as posting lists: the ascending row numbers of
the failing documents, one list for each part of the corpus and each range of
row numbers. What a filter removes after others is its list without the union
of theirs. Both are merges that gallop over stretches which only one list
has, done range by range in parallel; the sizes are summed.

The filters: A: under 100 words; B: under 80 % of the words are different; C:
over 10 % of the characters are capitals A-Z; D: holds one of ``#$%&*|``; E:
the same text stands under a smaller doc_id.

Odd rows: a null text is empty; a null language is the part ``''``; a null
doc_id counts as greater than all others; repeated rows each count, and none
of them is smaller than the others; without a label a document is neither good
nor toxic; an empty table has no parts and gives no rows. Other columns are
not read.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heapreplace
from hashlib import blake2b
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policyflow.llm.tables import table, text_or_empty
from policyflow.session import stage

FILTERS = "ABCDE"
SAME_TEXT = FILTERS.index("E")
MIN_WORDS = 100
MIN_DIFFERENT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
# Row numbers that share a posting list: so many bits below the list's number.
RANGE_BITS = 12
LAST_ID = (1 << 63) - 1

OVERLAPS = "part string, before int, filter int, documents long, removed long, good_lost long, toxic_lost long"


def failures_of(text: bytes) -> int:
    """The filters on single texts that this one fails, a bit for each."""
    words = text.split()  # of bytes: at space and the controls 9 to 13
    # Bytes that go on with a character are 10xxxxxx.
    size = len(text.decode())
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DIFFERENT_PERCENT * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * size) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def filtered_documents(docs: DataFrame) -> DataFrame:
    """One row per document: row, doc_id, part, and a bit for each failed filter."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch.column(2)]
            fails = pa.array([failures_of(text) for text in texts], pa.int32())
            digests = pa.array([blake2b(text, digest_size=16).digest() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], fails, digests], ["doc_id", "part", "fails", "digest"])

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id")
    judged = docs.select(doc_id, text_or_empty("lang").alias("part"), text_or_empty().cast("binary").alias("text")).mapInArrow(
        judge, "doc_id long, part string, fails int, digest binary"
    )
    rows = stage(judged.withColumn("row", F.monotonically_increasing_id()), "filtered")
    # Every text's smallest doc_id. Joined by doc_id too, so that many copies of
    # a text don't meet in one task.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.when(F.col("first"), 0).otherwise(1 << SAME_TEXT)
    return rows.join(firsts, ["doc_id", "digest"], "left").select(
        "row", "doc_id", "part", F.col("fails").bitwiseOR(repeated).alias("fails")
    )


def posting_lists(documents: DataFrame, labels: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """For each part and range of row numbers: the number of documents, and the
    ascending numbers of those failing each filter, of good and of toxic ones."""
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    # Only failing rows are ever looked up among the good and the toxic ones.
    failing = F.col("fails") > 0
    members = {name: F.col("fails").bitwiseAND(F.lit(1 << i)) > 0 for i, name in enumerate(filters)}
    members |= {name: failing & F.col(name) for name in ("good", "toxic")}
    return (
        documents.join(marks, "doc_id", "left")
        .groupBy("part", F.shiftright("row", RANGE_BITS).alias("range"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            *[F.sort_array(F.collect_list(F.when(inside, F.col("row")))).alias(name) for name, inside in members.items()],
        )
    )


def gallop(ids: list[int], value: int, at: int) -> int:
    """The first place from ``at`` on that holds ``value`` or more, found by steps
    that double, then by halving the last one."""
    step = 1
    while at + step < len(ids) and ids[at + step] < value:
        at += step
        step *= 2
    return bisect_left(ids, value, at, min(at + step, len(ids)))


def union(lists: Sequence[list[int]]) -> list[int]:
    """All ids of several ascending lists, each once, in ascending order."""
    found: list[int] = []
    heads = [(ids[0], number, 0) for number, ids in enumerate(lists) if ids]
    heapify(heads)
    while len(heads) > 1:
        value, number, at = heads[0]
        ids, limit = lists[number], min(heads[1:3])[0]
        # An id that another list has too is left to that list.
        end = gallop(ids, limit, at) if value < limit else at + 1
        if value < limit:
            found += ids[at:end]
        if end < len(ids):
            heapreplace(heads, (ids[end], number, end))
        else:
            heappop(heads)
    for _, number, at in heads:
        found += lists[number][at:]
    return found


def difference(ids: list[int], others: list[int]) -> list[int]:
    """The ids of one ascending list that another lacks."""
    found: list[int] = []
    at = place = 0
    while at < len(ids) and place < len(others):
        if ids[at] == others[place]:
            at += 1
            place += 1
        elif ids[at] < others[place]:
            end = gallop(ids, others[place], at)
            found += ids[at:end]
            at = end
        else:
            place = gallop(others, ids[at], place)
    return found + ids[at:]


def overlaps(postings: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What each filter removes after each set of others (``before``, a bit for each)."""
    count = len(filters)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple, list[int]] = {}
            for part, documents, *lists in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                *fails, good, toxic = lists
                for before in range(1 << count):
                    gone = union([fails[i] for i in range(count) if before >> i & 1])
                    for i in range(count):
                        if not before >> i & 1:
                            removed = difference(fails[i], gone)
                            lost = [len(removed) - len(difference(removed, marked)) for marked in (good, toxic)]
                            total = sums.setdefault((part, before, i), [0] * 4)
                            for place, more in enumerate([documents, len(removed), *lost]):
                                total[place] += more
            rows = [(*key, *total) for key, total in sums.items()]
            kinds = [pa.string(), pa.int32(), pa.int32(), *[pa.int64()] * 4]
            arrays = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in OVERLAPS.split(", ")])

    compared = postings.select("part", "documents", *filters, "good", "toxic").mapInArrow(compare, OVERLAPS)
    return compared.groupBy("part", "before", "filter").agg(
        *[F.sum(name).alias(name) for name in ("documents", "removed", "good_lost", "toxic_lost")]
    )


def audit_orders(sizes: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from :func:`overlaps`."""
    count = len(filters)
    steps = [
        ("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
        for order in permutations(range(count))
        for step in range(count)
    ]
    plan = sizes.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    # In how many orders exactly so many given filters come before one.
    orders = F.array(*[F.lit(factorial(n) * factorial(count - 1 - n)) for n in range(count)])
    alone = F.lit((1 << count) - 1) - F.expr("shiftleft(1, filter)")
    # A filter has one row for each set of others: 16 of them.
    one_filter = Window.partitionBy("part", "filter")
    known = sizes.select(
        "*",
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).over(one_filter).alias("fails"),
        F.sum(F.when(F.col("before") == alone, F.col("removed"))).over(one_filter).alias("unique_fails"),
        F.sum(F.col("removed") * F.get(orders, F.bit_count("before"))).over(one_filter).alias("shapley"),
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return known.join(F.broadcast(plan), ["before", "filter"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of all filters over all documents."""
    return audit_orders(overlaps(posting_lists(filtered_documents(docs), labels)))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the filters overlap on every part of the documents."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
