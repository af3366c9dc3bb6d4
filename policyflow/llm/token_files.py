"""A corpus as compressed files of token ids.

Every document is encoded once, and the ids of all documents are counted into
one frequency table (its size is the vocabulary's). Documents are then put in
ascending id order, gathered to blocks of about a million ids and each block
is entropy-coded on its own (see :mod:`policyflow.llm.rans`). The files are
Parquet: one row per block with the block's bytes and the ids and lengths of
its documents, so Spark commits and reads them like any table, and a task that
is lost is simply run again. Blocks decode in parallel.

Odd rows: a null text counts as empty and holds the end id alone; repeated
rows are stored as often; an empty table gives no blocks. Other columns are
not read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policyflow.llm.rans import FrequencyTable, decode_block, encode_block
from policyflow.llm.tables import table, text_or_empty
from policyflow.llm.token_pieces import PieceEncoder, read_tokenizer
from policyflow.session import new_run_dir, stage

END_ID = 2
BLOCK_IDS = 1 << 20
# How byte-level vocabularies write a space.
SPACE = "\u0120"
WORDS_TOGETHER = 5_000
# Words remembered by one worker: about 170 MB.
WORDS_REMEMBERED = 750_000
BLOCKS = "part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
READ = "doc_id long, start long, n_tokens long, ids binary"


@lru_cache(1)
def worker_pieces(tokenizer_json: str, width: str) -> PieceEncoder:
    """The tokenizer and its remembered pieces, made once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, width).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values()) + 1, bool)
    spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        """Many words in one call, cut again at the tokens that begin with a space."""
        found: list[bytes] = []
        for start in range(0, len(words), WORDS_TOGETHER):
            some = words[start : start + WORDS_TOGETHER]
            ids = np.frombuffer(encode(["".join(some)])[0], width)
            begins = np.flatnonzero(spaced[ids]) * ids.itemsize
            if len(begins) == len(some):
                whole, ends = ids.tobytes(), [*begins[1:].tolist(), ids.nbytes]
                found += [whole[begin:end] for begin, end in zip(begins.tolist(), ends, strict=True)]
            else:
                found += encode(some)
        return found

    return PieceEncoder(encode, encode_words, WORDS_REMEMBERED)


def encode_documents(docs: DataFrame, tokenizer_json: str, width: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids): each whole text's ids and the end id, as integers of type ``width``."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = worker_pieces(spec.value, width), np.array([end_id], width).tobytes()
        for batch in batches:
            ids = [found + end for found in pieces.text_ids(text.as_py() for text in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        encode, "doc_id long, ids binary"
    )


def id_counts(encoded: DataFrame, width: str, vocabulary: int) -> np.ndarray:
    """How often each id occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    # One row for each id of the vocabulary at most.
    for row in encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, block_ids: int = BLOCK_IDS) -> FrequencyTable:
    """Write all documents' ids under ``path`` in ascending doc_id order.

    Returns the frequency table, which is also needed to read them.
    """
    spec = json.loads(tokenizer_json)
    vocabulary = 1 + max([END_ID, *spec["model"]["vocab"].values(), *[t["id"] for t in spec.get("added_tokens", [])]])
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    encoded = stage(encode_documents(docs, tokenizer_json, width), "token-ids")
    frequencies = FrequencyTable(id_counts(encoded, width, vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            lengths = [len(t) for t in texts]
            values = [[part], [first], [size], [doc_ids], [lengths], [encode_block(np.concatenate(texts), shared.value)]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "first", "n_tokens", "doc_ids", "lengths", "block"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids.as_py(), width))
                size += len(texts[-1])
                if size >= block_ids:
                    yield block()
                    doc_ids, texts, first, size = [], [], first + size, 0
        if texts:
            yield block()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(to_blocks, BLOCKS).write.option("compression", "none").parquet(path)
    return frequencies


def read_token_files(spark: SparkSession, path: str, frequencies: FrequencyTable) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts the ids
    of all documents before it, and ids are little-endian 32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per written partition.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    shared = spark.sparkContext.broadcast(frequencies)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
                ids = decode_block(block.as_py(), shared.value).astype("<u4")
                sizes = np.array(lengths.as_py())
                begins = np.cumsum(sizes) - sizes
                texts = [ids[b : b + n].tobytes() for b, n in zip(begins, sizes, strict=True)]
                columns = [pa.array(doc_ids.as_py(), pa.int64()), pa.array(begins + start.as_py()), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"]
                )

    placed = blocks.join(F.broadcast(starts), "part")
    return placed.select((F.col("first") + F.col("_before")).alias("start"), "doc_ids", "lengths", "block").mapInArrow(
        decode, READ
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the
    files that all documents were written to."""
    path = new_run_dir(spark, "token-files")
    frequencies = write_token_files(table(spark, data_dir, "documents"), path, read_tokenizer())
    return read_token_files(spark, path, frequencies).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
