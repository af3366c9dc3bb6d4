"""Text probability by a hierarchical Pitman-Yor language model.

Each word has a restaurant for the words that follow it. Their parent is one
restaurant for words in any place, whose parent gives every known word and one
unknown word the same chance. Customers are the words of the training texts:
a customer joins a table of its word or opens one, and every table is a
customer of the parent. Sweeps seat all customers again and again, each given
the table counts of the sweep before; the predictive probabilities of several
sweeps are averaged.

A cell is a word in the restaurant of the word before it. A lone customer
always has a table of its own, so the sweeps pass over the cells with two or
more customers only. Cells and restaurants are tables that grow with the
corpus, joined by word; nothing of that size is collected.

The most frequent words, and the most frequent cells, make up much of every
text and would burden single tasks. Their values go to every task as tables of
fixed size; all others are joined, with the same result.

Odd rows: a null or empty text is its end mark alone; repeated rows count and
score as often; without training texts every word is unknown; an empty table
gives no rows. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.tables import bucket_of_id, table, text_or_empty
from policyflow.llm.word_hashes import MIX, Remembered, scramble
from policyflow.session import stage

HELD_OUT_FOLDS = 10
# Words and cells whose values go to every task.
FREQUENT_WORDS = 1 << 17
FREQUENT_CELLS = 1 << 20
DISCOUNT = 0.75
STRENGTH = 1.0
BURN_IN = 2
KEPT_SWEEPS = 3
SMOOTHING = 0.1  # of the plain word frequencies beside the model's score
END = 0  # the hash that stands for the end of a text


WORD_KEYS = Remembered(lambda word: xxhash.xxh64_intdigest(word) >> 1 or 1)


def text_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, with END after each text, and the
    number of hashes for each text."""
    keys, sizes = [], []
    for text in texts:
        words = text.as_py().encode(errors="replace").lower().split()
        keys.append(np.fromiter(map(WORD_KEYS.__getitem__, words), np.int64, len(words)))
        keys.append(np.array([END]))
        sizes.append(len(words) + 1)
    return np.concatenate([np.zeros(0, np.int64), *keys]), np.array(sizes, np.int64)


def text_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cell of each word as one hash, the word, the word before it, and the
    number of words of each text."""
    words, sizes = text_keys(texts)
    before = np.concatenate([words[-1:], words[:-1]])  # a text begins after an end
    cells = scramble(before.view(np.uint64) * np.uint64(MIX) + words.view(np.uint64)).view(np.int64)
    return cells, words, before, sizes


def in_training() -> Column:
    return bucket_of_id(HELD_OUT_FOLDS) != 0


def cell_counts(docs: DataFrame) -> DataFrame:
    """(context, word, n): how often each word follows ``context`` in training
    texts; cells that only other texts have count 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, words, before, sizes = text_cells(batch.column(1))
            train = np.repeat(batch.column(0).to_numpy(zero_copy_only=False).astype(bool), sizes)
            _, first, cell = np.unique(cells, return_index=True, return_inverse=True)
            n = np.bincount(cell, train, len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(before[first]), pa.array(words[first]), pa.array(n)], ["context", "word", "n"])

    texts = docs.select(in_training().alias("train"), text_or_empty().alias("text"))
    return texts.mapInArrow(count, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n"))


def by_word(cells: DataFrame, **sums: tuple[Column, Column]) -> DataFrame:
    """Sums over the cells of each word: of the first column where it is the cell's
    word, and of the second where it is the context."""
    sides = [F.struct(F.col(key).alias("word"), *[c[i].cast("long").alias(k) for k, c in sums.items()]) for i, key in enumerate(("word", "context"))]
    return cells.select(F.inline(F.array(*sides))).groupBy("word").agg(*[F.sum(k).alias(k) for k in sums])


def frequent_from(counts: DataFrame, most: int) -> int:
    """The lowest ``n`` from which on there are at most ``most`` rows."""
    rows, lowest = 0, 1 << 62
    for r in counts.where("n > 0").groupBy("n").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("n")).toLocalIterator():
        rows += r.rows
        if rows > most:
            break
        lowest = r.n
    return lowest


def look_up(cells: DataFrame, key: str, words: DataFrame, frequent: int) -> DataFrame:
    """Join the cells with the words by ``key``. Words that occur ``frequent`` times
    or more go to every task, so no task gets all cells of such a word."""
    words = words.withColumnRenamed("word", key)
    top = F.broadcast(words.where(F.col(f"{key}_n") >= frequent))
    rest = cells.join(F.broadcast(top.select(key)), key, "left_anti").join(words.where(F.col(f"{key}_n") < frequent), key)
    return cells.join(top, key).unionByName(rest)


def seat(customers: np.ndarray, opening: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Tables that so many customers of one word take, for many words at once.

    ``opening`` is the weight of a new table. The first 32 customers are seated
    one by one, later ones in groups a tenth as large as those before them.
    """
    tables = np.minimum(customers, 1).astype(float)
    seated, who = 1, np.flatnonzero(customers > 1)
    while who.size:
        group = max(1, seated // 10) if seated >= 32 else 1
        coming = np.minimum(customers[who] - seated, group)
        at_old = np.maximum(seated - DISCOUNT * tables[who], 1e-9)
        tables[who] += draw.binomial(coming, opening[who] / (at_old + opening[who]))
        seated += group
        who = who[customers[who] > seated]
    return tables


def seated(rows: DataFrame, customers: str, opening: Column, tables: str) -> DataFrame:
    """The rows with one more column: the tables that each row's customers take."""
    names = rows.columns
    rows = rows.withColumn("_opening", opening.cast("double"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                draw = np.random.default_rng(abs(batch.column(0)[0].as_py()))
                found = seat(batch.column(customers).to_numpy(), batch.column("_opening").to_numpy(), draw)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.astype(np.int64))], [*names, tables])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kinds}, {tables} long")


def learn(cells: DataFrame, words: DataFrame, tokens: int, known: int, frequent: int) -> tuple[DataFrame, DataFrame]:
    """The repeated cells with their ``tables`` in each kept sweep, and all words
    with ``tables`` of their restaurants and their ``chances`` in any place.

    ``words`` has (word, n, above, below): its count, and the lone customers of
    the word and those of its restaurant.
    """
    repeated = cells.where("n > 1").withColumn("tables", F.array().cast("array<long>"))
    # A word that occurs once has one table everywhere, so only others are seated.
    once = words.where("n = 1").count()
    state = words.where("n > 1").withColumns({"tables": F.array().cast("array<long>"), "chances": F.array().cast("array<double>")})
    now_tables, now_chance = F.col("n") / 2, F.col("n") / F.lit(float(max(1, tokens)))
    parent_tables = float(known)
    lone: list[tuple[float, float]] = []
    for sweep in range(BURN_IN + KEPT_SWEEPS):
        contexts = state.select("word", F.col("n").alias("context_n"), (STRENGTH + DISCOUNT * now_tables).alias("weight"))
        chances = state.select("word", F.col("n").alias("word_n"), now_chance.alias("chance"))
        found = look_up(look_up(repeated, "context", contexts, frequent), "word", chances, frequent)
        found = found.select("context", "word", "n", "tables", (F.col("weight") * F.col("chance")).alias("opening"))
        found = seated(found, "n", F.col("opening"), "now").drop("opening")
        keep = sweep >= BURN_IN
        found = stage(found.withColumn("tables", F.concat("tables", F.array("now")) if keep else F.col("tables")), "seated-cells")
        sums = by_word(found, more_above=(F.col("now"), F.lit(0)), more_below=(F.lit(0), F.col("now")))
        repeated = found.drop("now")

        state = state.select("word", "n", "above", "below", "tables", "chances").join(sums, "word", "left").select(
            "word", "n", "above", "below", "tables", "chances",
            (F.col("above") + F.coalesce("more_above", F.lit(0))).alias("customers"),
            (F.col("below") + F.coalesce("more_below", F.lit(0))).alias("own"),
        )
        state = stage(seated(state, "customers", F.lit((STRENGTH + DISCOUNT * parent_tables) / (known + 1)), "parents"), "seated-words")
        total = state.agg(F.sum("customers").alias("customers"), F.sum("parents").alias("parents")).first()
        parent_tables = float((total.parents or 0) + once)
        fresh, all_customers = (STRENGTH + DISCOUNT * parent_tables) / (known + 1), STRENGTH + (total.customers or 0) + once
        now_tables = F.col("own")
        now_chance = (F.col("customers") - DISCOUNT * F.col("parents") + fresh) / all_customers
        if keep:
            lone.append((fresh / all_customers, (1 - DISCOUNT + fresh) / all_customers))
            state = state.withColumns({"tables": F.concat("tables", F.array("own")), "chances": F.concat("chances", F.array(now_chance))})
    unknown, single = (F.array(*map(F.lit, x)) for x in zip(*lone, strict=True))
    rare = words.where("n < 2").select(
        "word", "n", F.array_repeat("n", KEPT_SWEEPS).alias("tables"), F.when(F.col("n") == 1, single).otherwise(unknown).alias("chances")
    )
    return repeated, state.select("word", "n", "tables", "chances").unionByName(rare)


def cell_scores(cells: DataFrame, repeated: DataFrame, words: DataFrame, tokens: int, known: int, frequent: int) -> DataFrame:
    """(cell, n, known, base, score): log10 probabilities of each cell's word, by
    its plain frequency and by the model averaged over the kept sweeps."""
    rows = cells.where("n < 2").withColumn("tables", F.array_repeat("n", KEPT_SWEEPS)).unionByName(repeated)
    contexts = words.select("word", F.col("n").alias("context_n"), F.col("tables").alias("all_tables"))
    rows = look_up(rows, "context", contexts, frequent)
    rows = look_up(rows, "word", words.select("word", F.col("n").alias("word_n"), "chances"), frequent)
    sweeps = [
        F.col("n") - DISCOUNT * F.get("tables", F.lit(k)) + (STRENGTH + DISCOUNT * F.get("all_tables", F.lit(k))) * F.get("chances", F.lit(k))
        for k in range(KEPT_SWEEPS)
    ]
    chance = sum(sweeps[1:], sweeps[0]) / KEPT_SWEEPS / (STRENGTH + F.col("context_n"))
    rows = rows.select(
        "context",
        "word",
        "n",
        (F.col("word_n") > 0).cast("long").alias("known"),
        F.log10((F.col("word_n") + SMOOTHING) / (tokens + SMOOTHING * (known + 1))).alias("base"),
        F.log10(chance).alias("score"),
    )

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, words = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            cells = scramble(before * np.uint64(MIX) + words).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cells), *batch.columns[2:]], ["cell", *batch.schema.names[2:]])

    return rows.mapInArrow(name, "cell long, n long, known long, base double, score double")


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document with the log10 probability that the model gives its
    text (``score``) and the one by plain word frequencies (``base_score``)."""
    cells = stage(cell_counts(docs), "word-cells")
    alone = F.col("n") == 1
    words = stage(by_word(cells, n=(F.col("n"), F.lit(0)), above=(alone, F.lit(0)), below=(F.lit(0), alone)), "words")
    totals = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("known")).first()
    tokens, known = totals.tokens or 0, totals.known
    frequent = frequent_from(words, FREQUENT_WORDS)
    repeated, model = learn(cells, words, tokens, known, frequent)
    scores = stage(cell_scores(cells, repeated, model, tokens, known, frequent), "cell-scores")

    common = frequent_from(cells, FREQUENT_CELLS)
    top = scores.where(F.col("n") >= common).select("cell", F.col("base").cast("float"), F.col("score").cast("float")).toArrow().sort_by("cell")
    shared = docs.sparkSession.sparkContext.broadcast([c.to_numpy() for c in top.columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text the sums over its frequent cells, and a row for each other cell."""
        keys, *values = shared.value
        for batch in batches:
            found, _, _, sizes = text_cells(batch.column(1))
            text = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
            hit = keys[at] == found if len(keys) else np.zeros(len(found), bool)
            sums = [np.bincount(text[hit], x, len(sizes)) for x in (None, *(v[at[hit]] for v in values))]
            ids, rest = batch.column(0), int((~hit).sum())
            # The sums need no cell; numbers spread their rows over the tasks of the join.
            spread = scramble(np.arange(len(sizes), dtype=np.uint64)).view(np.int64)
            columns = [
                pa.concat_arrays([ids, ids.take(pa.array(text[~hit]))]),
                pa.array(np.concatenate([spread, found[~hit]])),
                *(pa.concat_arrays([pa.array(x), pa.nulls(rest, pa.array(x).type)]) for x in (sizes, sums[0].astype(np.int64), *sums[1:])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "cell", "n_tokens", "n_known", "base", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    rows = texts.mapInArrow(read, "doc_id long, cell long, n_tokens long, n_known long, base double, score double")
    others = scores.where(F.col("n") < common).select("cell", *[F.col(c).alias(f"cell_{c}") for c in ("known", "base", "score")])
    sums = rows.join(others, "cell", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", "cell_known")).alias("n_known"),
        F.sum(F.coalesce("base", "cell_base")).alias("base_score"),
        F.sum(F.coalesce("score", "cell_score")).alias("score"),
    )
    return sums.select(
        "doc_id",
        (~in_training()).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document's text; perplexity is
    10 ^ (-score / n_tokens)."""
    return score_documents(table(spark, data_dir, "documents"))
