"""Training sequences of fixed length, packed along a space-filling curve.

Documents that stand side by side in a sequence are read together, so they
should be alike, and no place should be wasted on padding. Each document's
token counts are hashed to a short vector and projected to three dimensions.
A Hilbert curve through that cube gives the document its key, rows are sorted
by key in ranges, and each range is filled into sequences from its first
document to its last. A document that doesn't fit is cut and goes on in the
next sequence.

What is left at the end of a range is cut into sequences whose lengths are
powers of two. They need no padding either, and no range has to know about
the others: all of them are packed in parallel.

Odd rows: a null text counts as empty and holds the end id alone; a null
doc_id is kept; repeated rows are packed as often; documents with equal keys
follow each other by doc_id; an empty table gives no sequences. Other columns
are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.sharding import hilbert_index
from policyflow.llm.tables import table, text_or_empty
from policyflow.llm.token_files import worker_pieces
from policyflow.llm.token_pieces import read_tokenizer
from policyflow.operators.ranking import PLACE_BITS
from policyflow.session import new_run_dir, stage

END_ID = 1
SEQUENCE_IDS = 2048
BUCKETS = 512
AXES = ["x", "y", "z"]
BITS = 8
# The vocabulary must have fewer ids than this.
WIDTH = "<u2"

PIECE = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64()), ("doc_tokens", pa.int64())]
SEQUENCES = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>"
)


def projection() -> np.ndarray:
    """Fixed random directions of the hashed vector's buckets."""
    return np.random.default_rng(11).standard_normal((BUCKETS, len(AXES)))


def bucket_of(ids: np.ndarray) -> np.ndarray:
    """The bucket of each id: the high bits of a multiplicative hash."""
    return (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def encoded_vectors(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids, x, y, z): each whole text's ids with the end id, and where
    its hashed token counts lie in three dimensions."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end, directions = worker_pieces(spec.value, WIDTH), np.array([end_id], WIDTH).tobytes(), projection()
        for batch in batches:
            ids = [found + end for found in pieces.text_ids(text.as_py() for text in batch.column(1))]
            points = np.empty((len(ids), len(AXES)))
            for row, found in enumerate(ids):
                # Roots keep the most frequent tokens from outweighing all others.
                counts = np.sqrt(np.bincount(bucket_of(np.frombuffer(found, WIDTH)), minlength=BUCKETS))
                points[row] = counts @ directions / np.linalg.norm(counts)
            columns = [batch.column(0), pa.array(ids, pa.binary()), *map(pa.array, points.T)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", *AXES])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        encode, "doc_id long, ids binary, " + ", ".join(f"{axis} double" for axis in AXES)
    )


def curve_key(points: DataFrame) -> Column:
    """Place of each point on the Hilbert curve through a cube that the points
    fill about evenly in every direction."""
    spread = points.agg(*[f(axis).alias(f.__name__ + axis) for axis in AXES for f in (F.avg, F.stddev_pop)]).first()
    cells = []
    for axis in AXES:
        middle, width = spread["avg" + axis] or 0.0, spread["stddev_pop" + axis] or 1.0
        # The logistic curve turns normally distributed values into nearly even ones.
        share = F.lit(1.0) / (F.lit(1.0) + F.exp((F.lit(middle) - F.col(axis)) * F.lit(1.7 / width)))
        cells.append(F.least(F.floor(share * F.lit(1 << BITS)), F.lit((1 << BITS) - 1)).cast("int"))
    return hilbert_index(cells, BITS)


def powers_of_two(n: int) -> Iterator[int]:
    """The powers of two that add up to ``n``, largest first."""
    while n:
        yield 1 << n.bit_length() - 1
        n -= 1 << n.bit_length() - 1


class SequenceFiller:
    """Fills one sequence after the other with the documents it is given."""

    def __init__(self, first_id: int, size: int):
        self.next_id, self.size = first_id, size
        self.waiting: list[tuple[int | None, int, np.ndarray, int]] = []  # doc_id, start, ids, doc_tokens
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; yields the sequences that it fills."""
        self.waiting.append((doc_id, 0, ids, len(ids)))
        self.held += len(ids)
        if self.held >= self.size:
            yield from self._take([self.size] * (self.held // self.size))

    def finish(self) -> Iterator[tuple]:
        """What is left, in sequences of lengths that are powers of two."""
        yield from self._take(list(powers_of_two(self.held)))

    def _take(self, sizes: list[int]) -> Iterator[tuple]:
        rows, self.waiting = iter(self.waiting), []
        row = None
        for size in sizes:
            pieces, parts, offset = [], [], 0
            while offset < size:
                doc_id, start, ids, total = row or next(rows)
                taken = ids[: size - offset]
                pieces.append((doc_id, start, len(taken), offset, total))
                parts.append(taken)
                offset += len(taken)
                rest = ids[len(taken) :]
                row = (doc_id, start + len(taken), rest, total) if len(rest) else None
            yield self.next_id, size, np.concatenate(parts).astype("<u4").tobytes(), pieces
            self.next_id += 1
            self.held -= size
        self.waiting = [*([row] if row else []), *rows]


def write_sequences(docs: DataFrame, path: str, tokenizer_json: str, size: int = SEQUENCE_IDS, end_id: int = END_ID) -> None:
    """Pack all documents and write the sequences under ``path``: sequence_id,
    n_tokens, ids (little-endian, 32 bits each) and the pieces of documents in it.

    ``size`` must be a power of two.
    """
    encoded = stage(encoded_vectors(docs, tokenizer_json, end_id), "vectors")
    keyed = encoded.select(curve_key(encoded).alias("curve"), "doc_id", "ids")
    ordered = keyed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = SequenceFiller(TaskContext.get().partitionId() << PLACE_BITS, size)
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct(PIECE))]

        def rows(sequences: list[tuple]) -> pa.RecordBatch:
            named = [[dict(zip([name for name, _ in PIECE], p, strict=True)) for p in s[3]] for s in sequences]
            columns = [*([s[i] for s in sequences] for i in range(3)), named]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["sequence_id", "n_tokens", "ids", "pieces"])

        for batch in batches:
            full = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                full += filler.add(doc_id, np.frombuffer(ids.as_py(), WIDTH))
            yield rows(full)
        yield rows(list(filler.finish()))

    ordered.select("doc_id", "ids").mapInArrow(pack, SEQUENCES).write.option("compression", "zstd").parquet(path)


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """One row per piece of a document: doc_id, start (ids of the document before
    it), length, offset in its sequence, doc_tokens, sequence_id and its ids."""
    pieces = spark.read.schema(SEQUENCES).parquet(path).select("sequence_id", "ids", F.explode("pieces").alias("piece"))
    ids = F.substring("ids", F.col("piece.offset").cast("int") * 4 + 1, F.col("piece.length").cast("int") * 4)
    return pieces.select("piece.*", "sequence_id", ids.alias("ids"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a
    checksum of its ids, read back from the files."""
    path = new_run_dir(spark, "sequences")
    write_sequences(table(spark, data_dir, "documents"), path, read_tokenizer())
    return read_pieces(spark, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
