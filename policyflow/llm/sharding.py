"""Shards in Hilbert-curve order of several metadata dimensions.

Language, source and text length are each quantised to a few bits. The Hilbert
curve visits the cells of that cube so that neighbours on the curve are
neighbours in every dimension; rows sorted by curve index and cut into equal
runs give files whose metadata ranges are narrow in all dimensions at once, so
a reader that filters on any of them skips most files.

All work is in DataFrame expressions. A cell that holds a large share of the
rows is no bottleneck: rows are ordered by (curve index, doc_id), and the
ranges of that order split inside a cell.

Odd rows: a null text counts as empty, a null language or source as the empty
string; repeated rows keep a place each; an empty table gives no rows. Other
columns of the input are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.tables import table, text_or_empty, with_row_ids
from policyflow.operators.ranking import with_rank

DIMENSIONS = 3
BITS = 6
SHARDS = 40
# Bytes a row takes beside its text.
ROW_OVERHEAD = 16


def curve_steps(n: int = DIMENSIONS) -> tuple[list[int], list[int]]:
    """The Hilbert curve as a table: for each (state, cell bits) the cell's digit
    on the curve and the next state.

    A state is the corner where the curve enters a cube and the axis along
    which it leaves; digits follow the reflected Gray code.
    """
    size = 1 << n
    gray = [i ^ (i >> 1) for i in range(size)]
    trailing_ones = [((~i) & (i + 1)).bit_length() - 1 for i in range(size)]

    def rotate(x: int, by: int) -> int:
        by %= n
        return ((x << by) | (x >> (n - by))) & (size - 1)

    digits, following = [], []
    for state in range(size * n):
        corner, axis = divmod(state, n)
        for cell in range(size):
            digit = gray.index(rotate(cell ^ corner, -(axis + 1)))
            entry = gray[2 * ((digit - 1) // 2)] if digit else 0
            turn = trailing_ones[digit if digit % 2 else digit - 1] if digit else 0
            digits.append(digit)
            following.append((corner ^ rotate(entry, axis + 1)) * n + (axis + turn + 1) % n)
    return digits, following


def hilbert_index(dims: list[Column], bits: int = BITS) -> Column:
    """Curve index of integer coordinates in [0, 2^bits)."""
    n = len(dims)
    digits, following = (F.array(*map(F.lit, values)) for values in curve_steps(n))

    def cell(level: int) -> Column:
        parts = [F.shiftright(d.cast("int"), level).bitwiseAND(F.lit(1)) * F.lit(1 << i) for i, d in enumerate(dims)]
        return sum(parts[1:], parts[0])

    def step(at: Column, cell: Column) -> Column:
        key = at["state"] * F.lit(1 << n) + cell
        return F.struct(
            (at["index"] * F.lit(1 << n) + F.get(digits, key)).cast("bigint").alias("index"),
            F.get(following, key).cast("int").alias("state"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*[cell(b) for b in reversed(range(bits))]), start, step)["index"]


def category_cell(name: str, bits: int = BITS) -> Column:
    """A category's coordinate: equal values share it, many values spread evenly."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(name).cast("string"), F.lit(""))), F.lit(1 << bits)).cast("int")


def size_cell(size: Column, bits: int = BITS) -> Column:
    """A size's coordinate: four steps for each doubling."""
    step = F.floor(F.log2(size + F.lit(1)) * F.lit(4)) - F.lit(16)
    return F.least(F.greatest(step, F.lit(0)), F.lit((1 << bits) - 1)).cast("int")


def shard_by_curve(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, curve, shard, slot.

    Shards are runs of the curve order whose row counts differ by one at most;
    slots count from 0 inside each shard.
    """
    text = text_or_empty()
    size = F.octet_length(text)
    placed = docs.select(
        "doc_id",
        (size + F.lit(ROW_OVERHEAD)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        hilbert_index([category_cell("lang"), category_cell("source"), size_cell(size)]).alias("curve"),
    )
    ranked = with_rank(placed, ["curve", "doc_id"], "_rank", "_total")
    shard = F.expr(f"_rank * {shards} div _total")
    # The first rank r with r * shards div total = shard.
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (
        ranked.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("_rank") - first).cast("bigint"))
        .drop("_rank", "_total")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as one folder per shard, rows in slot order; their own
    columns of these two names give way."""
    numbered, row = with_row_ids(docs.drop("shard", "slot"))
    placed = shard_by_curve(numbered.select(F.col(row).alias("doc_id"), "text", "lang", "source"), shards)
    rows = numbered.join(placed.select(F.col("doc_id").alias(row), "shard", "slot"), row)
    rows = rows.select(*docs.drop("shard", "slot").columns, "shard", "slot")
    rows.repartitionByRange(shards, "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with shard row counts equal."""
    placed = shard_by_curve(table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )
