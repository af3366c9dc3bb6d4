"""Groups of near-duplicate documents by ProbMinHash, banding and verification.

1. Texts become weighted sets of five-word shingles. Each shingle is a Poisson
   process whose rate is its weight; its arrivals fall on random registers,
   and a register keeps the shingle that arrives first. A shingle stops once
   its next arrival comes after every register's first. Two texts agree in a
   register with their probability Jaccard similarity.
2. Equal texts are one class with one representative; only representatives
   go on.
3. Registers are grouped to bands; representatives that agree in a band meet.
   Rather than all pairs, a band's best connected members are compared with
   the others: by the share of equal registers first, and where that allows
   the similarity asked for, exactly, on their weighted shingles. Two texts are
   compared only in the first band that they share. Members already joined need no
   further comparison. What is left meets more members in the next round,
   sixteen times as many each time, until no two members of a band from different
   groups are uncompared.
4. Linked representatives form groups.

Near copies have a probability Jaccard similarity of 0.8 or more. For texts that
repeat no shingle this is the plain Jaccard similarity of their shingle sets.

Odd rows: texts of fewer than five words are one shingle; null and empty texts
are equal and form one group; repeated rows share a group; an empty table
gives no rows. ``one_of_each`` keeps all columns; only ids and texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.tables import table, text_or_empty, with_row_ids
from policyflow.llm.word_hashes import MIX, hash_words, scramble, window_hashes
from policyflow.operators.ranking import with_place
from policyflow.session import stage

SHINGLE = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares a band in 99.7 % of cases, one of 0.5 in 8 %.
BANDS = 40
BAND_REGISTERS = 9
REGISTERS = BANDS * BAND_REGISTERS
# Registers that one number holds a bit of.
WORD = 60
# Members of a band that are compared with the others in the first round, and how
# many times as many each later round takes.
FIRST_CENTRES = 2
CENTRE_GROWTH = 16
# Bits kept of each register, to count equal registers without the texts.
PLANES = 2
# Equal registers that a pair of similarity 0.8 has but once in a thousand cases
# fewer than: three standard deviations below the mean. A quarter of the differing
# registers look equal, since two bits of each are kept.
MIN_EQUAL = 285
# Shingles whose registers are filled at once.
PORTION = 25_000
# Ids up to which a list goes to every task.
BROADCAST_IDS = 2_000_000


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct shingles, ascending, and how often each occurs."""
    words = hash_words(text)
    return np.unique(window_hashes(words, tuple(range(min(SHINGLE, max(1, len(words)))))), return_counts=True)


def shorter(found: np.ndarray, weights: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending shingles cut to 32 bits, which tell those of two texts apart, and
    how often each occurs. Shingles that are equal then count as one."""
    cut, starts = np.unique((found >> np.uint64(32)).astype(np.uint32), return_index=True)
    totals = np.add.reduceat(weights, starts) if len(starts) else weights
    return cut.tobytes(), totals.astype(np.uint32).tobytes()


def registers(found: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The shingle that arrives first at each register, one row for each text.

    ``owner`` has the text of each shingle, as a number below ``texts``.
    """
    first = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    now, start, count = np.zeros(len(found)), 0, 1
    while len(found):
        numbers = np.arange(start + 1, start + count + 1, dtype=np.uint64) * np.uint64(MIX)
        random = scramble(found[:, None] + numbers)
        gaps = -np.log((random >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weights[:, None]
        times = now[:, None] + np.cumsum(gaps, axis=1)
        places = owner[:, None] * REGISTERS + (scramble(random) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, places.ravel(), times.ravel())
        row, column = np.nonzero(times == first[places])
        winner[places[row, column]] = found[row]
        last = first.reshape(texts, REGISTERS).max(axis=1)
        going = times[:, -1] < last[owner]
        found, weights, owner, now = found[going], weights[going], owner[going], times[going, -1]
        # The shingles of short texts need many arrivals, so each step takes twice as many.
        start, count = start + count, count * 2
    return winner.reshape(texts, REGISTERS)


def portions(texts: pa.Array) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """The shingles of consecutive texts, about PORTION shingles at a time."""
    portion, size = [], 0
    for text in texts:
        portion.append(shingles(text.as_py()))
        size += len(portion[-1][0])
        if size >= PORTION or len(portion) >= PORTION // REGISTERS:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, shingles, repeats, bands, planes) of every whole text.

    ``repeats`` says how often each shingle occurs. ``planes`` has the last bits
    of all registers: 64-bit numbers, of which each PLANES in a row hold one bit
    each of the same 60 registers.
    """
    factors = np.uint64(MIX) ** np.arange(BAND_REGISTERS, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = pa.list_(pa.int64())
        for batch in batches:
            done = 0
            # Each portion goes out by itself, so that a task never holds the sketches of a whole batch.
            for portion in portions(batch.column("text")):
                lengths = [len(found) for found, _ in portion]
                sets, repeats = zip(*(shorter(*text) for text in portion), strict=True)
                found, weights = (np.concatenate(parts) for parts in zip(*portion, strict=True))
                first = registers(found, weights, np.repeat(np.arange(len(portion)), lengths), len(portion))
                keys = (first.reshape(-1, BANDS, BAND_REGISTERS) * factors).sum(2) + np.arange(BANDS, dtype=np.uint64)
                bands = [row if size else [] for row, size in zip(scramble(keys).view(np.int64), lengths, strict=True)]
                bits = first.reshape(-1, REGISTERS // WORD, 1, WORD) >> np.arange(PLANES, dtype=np.uint64)[:, None] & np.uint64(1)
                planes = list((bits << np.arange(WORD, dtype=np.uint64)).sum(3).reshape(len(portion), -1).view(np.int64))
                rows = batch.slice(done, len(portion))
                done += len(portion)
                columns = [pa.array(sets, pa.binary()), pa.array(repeats, pa.binary()), pa.array(bands, numbers), pa.array(planes, numbers)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), *columns],
                    ["doc_id", "text_key", "shingles", "repeats", "bands", "planes"],
                )

    text = text_or_empty()
    # 128 bits tell different texts apart.
    return docs.select(F.col("doc_id").cast("long"), F.md5(text.cast("binary")).alias("text_key"), text.alias("text")).mapInArrow(
        sketch, "doc_id long, text_key string, shingles binary, repeats binary, bands array<long>, planes array<long>"
    )


def equal_registers(one: Column, other: Column) -> Column:
    """How many registers of two texts look equal, from their planes."""

    def differing(word: int) -> Column:
        planes = [F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k))) for k in range(word * PLANES, (word + 1) * PLANES)]
        return F.bit_count(reduce(Column.bitwiseOR, planes))

    return reduce(Column.__sub__, map(differing, range(REGISTERS // WORD)), F.lit(REGISTERS))


def similarity(one: np.ndarray, ones: np.ndarray, other: np.ndarray, others: np.ndarray) -> float:
    """Probability Jaccard similarity of two texts, from their shingles and how often each occurs.

    A shared shingle i counts 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).
    With the shared shingles in order of x / y, the first term is the greater
    one from i on, and the second one before i.
    """
    _, in_one, in_other = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    x, y = ones[in_one].astype(float), others[in_other].astype(float)
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    from_here = ones.sum() - np.cumsum(x) + x
    before = others.sum() - y.sum() + np.cumsum(y) - y
    return float((1 / (from_here / x + before / y)).sum())


def similar(pairs: DataFrame, sets: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) of texts that are at least so similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.frombuffer(value.as_buffer(), np.uint32) for value in column] for column in batch.columns[2:]]
            # Rounding must not part texts that are exactly so similar.
            keep = [similarity(*texts) >= at_least - 1e-9 for texts in zip(*columns, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = stage(pairs, "pairs")
    # A text may be in many pairs, but its id is kept only once.
    firsts, seconds = (pairs.select(F.col(k).alias("doc_id")).distinct() for k in ("a", "b"))
    needed = stage(firsts.unionByName(seconds).distinct(), "compared-texts")
    count = needed.count()
    if not count:
        return pairs
    needed = F.broadcast(needed) if count <= BROADCAST_IDS else needed
    sets = sets.join(needed, "doc_id", "left_semi")
    one, other = (
        sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"{k}_set"), F.col("repeats").alias(f"{k}_repeats")) for k in ("a", "b")
    )
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "a_set", "a_repeats", "b_set", "b_repeats")
    return both.mapInArrow(verify, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, group): the smallest id that links lead to, for each linked id."""
    both = stage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = stage(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("doc_id")).alias("group")), "groups")
    while True:
        seen = both.join(groups, both.b == groups.doc_id).groupBy("a").agg(F.min("group").alias("near"))
        lower = groups.join(seen, groups.doc_id == seen.a).select("doc_id", "group", F.least("group", "near").alias("low"))
        # A group's own group is a step ahead.
        ahead = groups.select(F.col("doc_id").alias("low"), F.col("group").alias("next"))
        step = stage(lower.join(ahead, "low").select("doc_id", F.col("group").alias("was"), F.least("low", "next").alias("group")), "groups")
        groups = step.select("doc_id", "group")
        if step.where("was <> group").isEmpty():
            return groups


def link_members(bands: DataFrame, reps: DataFrame, sets: DataFrame) -> DataFrame:
    """(doc_id, group) of all representatives with a similar one.

    ``bands`` has (band, place, n, doc_id) for the n members of each band with two or
    more, and ``reps`` the registers of each representative.
    """
    # Members of large bands come first.
    score = bands.groupBy("doc_id").agg(F.sum(-F.col("n")).alias("score"))
    # 32 bits tell a text's bands apart.
    marks = F.transform("bands", lambda band: F.shiftright(band, 32).cast("int")).alias("marks")
    spark = bands.sparkSession
    groups = spark.createDataFrame([], "doc_id long, group long")
    ranked = with_place(bands.drop("n").join(score, "doc_id"), ["band"], ["score", "doc_id"], "rank", total=bands.count())
    open_members = stage(ranked.drop("score").join(reps.select("doc_id", "planes", marks), "doc_id"), "band-members")
    links = spark.createDataFrame([], "a long, b long")
    done, centres = 0, FIRST_CENTRES
    while not open_members.isEmpty():
        grouped = open_members.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
        new = grouped.where(F.col("rank").between(done, done + centres - 1))
        one, other = new.alias("x"), grouped.alias("y")
        pairs = one.join(
            other,
            F.expr("x.band = y.band and x.rank < y.rank and x.group <> y.group")
            & (equal_registers(F.col("x.planes"), F.col("y.planes")) >= MIN_EQUAL)
            & F.expr("not arrays_overlap(slice(x.marks, 1, x.place), slice(y.marks, 1, x.place))"),
        ).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        found = stage(similar(pairs, sets), "similar-pairs")
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = components(links)
        done, centres = done + centres, centres * CENTRE_GROWTH
        # Bands whose uncompared members are all in one group are finished.
        left = open_members.where(F.col("rank") >= done).join(groups, "doc_id", "left")
        kinds = left.groupBy("band").agg(
            F.min(F.coalesce("group", "doc_id")).alias("low"), F.max(F.coalesce("group", "doc_id")).alias("high")
        )
        unfinished = kinds.where("low <> high").select("band")
        open_members = stage(open_members.where(F.col("rank") >= done).join(unfinished, "band", "left_semi"), "band-members")
    return groups


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and group_id, the smallest id of its group."""
    rows = stage(sketches(docs), "sketches")
    classes = stage(rows.groupBy("text_key").agg(F.min("doc_id").alias("rep")), "text-classes")
    reps = rows.select("doc_id", "planes", "bands").join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    members = reps.select("doc_id", F.posexplode("bands").alias("place", "band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bands = stage(members.join(shared, "band"), "bands")
    groups = link_members(bands, reps, rows.select("doc_id", "shingles", "repeats"))
    named = classes.join(groups.withColumnRenamed("doc_id", "rep"), "rep", "left")
    named = named.select("text_key", F.coalesce("group", "rep").alias("group_id"))
    return rows.select("doc_id", "text_key").join(named, "text_key").select("doc_id", "group_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all columns.

    Where ids repeat or are null they don't tell rows apart, so rows are numbered.
    """
    rows, row = with_row_ids(docs)
    groups = near_copy_groups(rows.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    if row == "doc_id":
        return docs.join(groups.where("doc_id <> group_id").select("doc_id"), "doc_id", "left_anti")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = rows.select(row, "doc_id").join(groups, row).groupBy("group_id").agg(F.min_by(row, order).alias(row))
    return rows.join(first.select(row), row, "left_semi").select(docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_copy_groups(table(spark, data_dir, "documents"))
