"""Benchmark passages inside documents, found by spaced seeds.

A seed hashes some words of a window and skips the others, by a few fixed
masks, so a passage is still found after single words were replaced. Seeds of
the benchmark are joined with seeds of the documents. Around each hit both
texts are compared word by word, and the best stretch, in which a replaced
word costs more than a kept one gains, must be long enough for the item's
length. Items shorter than a seed's window count where all their words occur.

A bit map of the benchmark's seeds, of fixed size, goes to every task first:
documents none of whose windows it knows leave no rows, so the joins see only
suspects, whatever the size of the corpus. A fuller map lets more suspects
through; it loses none.

Odd rows: null and empty texts match nothing; a passage repeated in a
document or in the benchmark is reported once for each benchmark item; empty
tables give no rows. ``clean_documents`` keeps all columns; nothing but ids
and texts is read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.tables import table, text_or_empty, with_row_ids
from policyflow.llm.word_hashes import hash_words, window_hashes
from policyflow.session import stage

# Word positions that each seed reads.
MASKS = ((0, 1, 2, 4, 5, 7, 8), (0, 1, 3, 4, 6, 8, 9), (0, 2, 3, 4, 7, 8, 9))
WINDOW = 1 + max(map(max, MASKS))
# Equal words that a passage needs: the smaller of a number and a share of its item.
MIN_MATCHED = 11
MIN_SHARE = 0.6
MISMATCH_COST = 2
MAP_BITS = 24
# Benchmark rows up to which a table goes to every task.
BROADCAST_ROWS = 200_000


def seeds(words: np.ndarray, short: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """All seeds of a text and the positions where their windows begin.

    ``short`` has the lengths of short items, whose seeds read every word.
    """
    masks = [*enumerate(MASKS), *((len(MASKS) + n, tuple(range(n))) for n in short)]
    found = [window_hashes(words, mask) ^ np.uint64(i) for i, mask in masks]
    return np.concatenate(found).view(np.int64), np.concatenate([np.arange(len(f)) for f in found])


def needed_words(length: int) -> int:
    """Equal words that a passage of an item of so many words needs."""
    return length if length < WINDOW else min(MIN_MATCHED, math.ceil(MIN_SHARE * length))


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """(item_id, item_words, seeds, places) of each benchmark text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [hash_words(text.as_py()) for text in batch.column(1)]
            found = [seeds(w, [len(w)] if 0 < len(w) < WINDOW else []) for w in words]
            columns = [
                batch.column(0),
                pa.array([w.tobytes() for w in words], pa.binary()),
                pa.array([s for s, _ in found], pa.list_(pa.int64())),
                pa.array([p for _, p in found], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "item_words", "seeds", "places"])

    texts = benchmark.select(F.col("item_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(read, "item_id long, item_words binary, seeds array<long>, places array<long>")


def map_places(seed: Column | np.ndarray) -> list:
    """The two bits of the map that stand for a seed."""
    mask = (1 << MAP_BITS) - 1
    if isinstance(seed, Column):
        return [F.shiftrightunsigned(seed, shift).bitwiseAND(F.lit(mask)) for shift in (0, MAP_BITS)]
    return [seed >> shift & mask for shift in (0, MAP_BITS)]


def seed_map(item_seeds: DataFrame) -> np.ndarray:
    """The bit map of all benchmark seeds: 2^MAP_BITS bits, however many there are."""
    bits = item_seeds.select(F.explode(F.array(*map_places(F.col("seed")))).alias("bit"))
    cells = bits.groupBy(F.shiftright("bit", 3).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("bit").bitwiseAND(F.lit(7)).cast("int"))).alias("bits")
    )
    found = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for row in cells.toLocalIterator():
        found[row.cell] = row.bits
    return found


def suspects(docs: DataFrame, known: np.ndarray, short: list[int]) -> DataFrame:
    """(doc_id, doc_words, hits) of documents with a window that the map knows."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            ids, texts, hits = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = hash_words(text.as_py())
                found, places = seeds(words, short)
                first, second = map_places(found)
                hit = np.flatnonzero(bits[first >> 3] >> (first & 7) & 1)
                second = second[hit]
                hit = hit[(bits[second >> 3] >> (second & 7) & 1) == 1]
                if hit.size:
                    ids.append(doc_id)
                    texts.append(words.tobytes())
                    hits.append([{"seed": s, "at": p} for s, p in zip(found[hit].tolist(), places[hit].tolist(), strict=True)])
            kind = pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.binary()), pa.array(hits, kind)], ["doc_id", "doc_words", "hits"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(search, "doc_id long, doc_words binary, hits array<struct<seed: long, at: long>>")


def best_stretch(doc: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Equal words in the best stretch with item word ``i`` beside document word
    ``i + shift``."""
    first, last = max(0, -shift), min(len(item), len(doc) - shift)
    same = item[first:last] == doc[first + shift : last + shift]
    gained = np.concatenate([[0], np.cumsum(np.where(same, 1, -MISMATCH_COST))])
    lowest = np.minimum.accumulate(gained)
    end = int(np.argmax(gained - lowest))
    begin = int(np.argmin(gained[: end + 1]))
    return int(same[begin:end].sum())


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, matched_words) for each document that holds a passage of
    a benchmark item."""
    items = stage(benchmark_words(benchmark), "benchmark-seeds")
    item_seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_at")
    )
    length = (F.length("item_words") / 8).cast("int").alias("n")
    short = [r.n for r in items.select(length).where(F.col("n").between(1, WINDOW - 1)).distinct().collect()]
    found = stage(suspects(docs, seed_map(item_seeds), short), "suspect-documents")

    def side(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows

    hits = found.select("doc_id", F.explode("hits").alias("h")).select("doc_id", "h.seed", "h.at")
    pairs = (
        hits.join(side(item_seeds), "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    compared = pairs.join(side(items.select("item_id", "item_words")), "item_id").join(
        found.select("doc_id", "doc_words"), "doc_id"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matched = [
                best_stretch(np.frombuffer(doc.as_buffer(), np.uint64), np.frombuffer(item.as_buffer(), np.uint64), shift.as_py())
                for doc, item, shift in zip(*batch.columns[2:], strict=True)
            ]
            enough = [m >= needed_words(len(item.as_buffer()) // 8) for m, item in zip(matched, batch.column(3), strict=True)]
            rows = [batch.column(0), batch.column(1), pa.array(matched, pa.int64())]
            yield pa.RecordBatch.from_arrays(rows, ["doc_id", "item_id", "matched_words"]).filter(pa.array(enough, pa.bool_()))

    return (
        compared.select("doc_id", "item_id", "doc_words", "item_words", "shift")
        .mapInArrow(compare, "doc_id long, item_id long, matched_words long")
        .groupBy("doc_id", "item_id")
        .agg(F.max("matched_words").alias("matched_words"))
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns; rows
    whose ids repeat or are null are judged each by its own text."""
    rows, row = with_row_ids(docs)
    found = find_passages(rows.select(F.col(row).alias("doc_id"), "text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's item."""
    return find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
