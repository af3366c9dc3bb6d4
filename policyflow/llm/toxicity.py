"""Toxic documents by a convolutional text classifier.

A word is embedded as the sum of two hashed vectors, one for the word and one
for its first letters, so inflected forms share a part. Filters over one, two
and three words run along the whole text, each keeps its largest response, and
a logistic layer weighs these.

The model is fitted to all labelled documents. They are dealt over tasks of about
ROWS_PER_TASK; in each epoch every task trains the common model on its own, and
the changes are averaged. Only the model and counts of fixed size reach the driver.

The vectors' first place starts from how much more often toxic documents hold
the word, which training then refines together with the rest.

The probability that separates toxic from other documents is chosen for each
language on documents held back. The language is guessed from the text by its
most frequent function words. Scores are shifted so that every language's own
threshold lies at THRESHOLD.

Odd rows: a null or empty text has no words and scores by the bias alone;
without usable labels of both kinds every score is 0; repeated rows score
alike; an empty table gives no rows. ``acceptable_documents`` keeps all
columns; nothing but id and text is read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.tables import bucket_of_id, table, text_or_empty
from policyflow.llm.word_hashes import Remembered
from policyflow.session import stage

# Labelled documents that one task trains on.
ROWS_PER_TASK = 4000
WORD_ROWS = 1 << 18
STEM_ROWS = 1 << 16
STEM_LETTERS = 4
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 2
RATE = 0.05
# Documents at which half of a word's log ratio counts.
SHRINK = 4
THRESHOLD = 0.7
# Documents whose hash modulo 10 is this or higher are held back for the thresholds.
HELD_BACK = 7
# Changes are added up as whole multiples of 1 / STEPS and probabilities counted in
# CUTS steps, so the fit is the same however the rows arrive.
STEPS = 1 << 30
CUTS = 10_000
HELD_OUT_FOLDS = 3
WORDS = re.compile(r"\w+")
# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the and of to in is that it was for with this from are",
    "de": "der die und das ist von zu den mit sich des ein eine nicht",
    "fr": "le les et est un une des du dans que pour qui au pas",
    "es": "el los y que en las por con del se lo una no su",
}
LANGUAGES = list(FUNCTION_WORDS)
LANGUAGE_OF = {word: i for i, words in enumerate(FUNCTION_WORDS.values()) for word in words.split()}


def word_rows(word: str) -> tuple[int, int, int]:
    """A word's row, its stem's row, and the language it speaks for, or -1."""
    return (
        zlib.crc32(word.encode(errors="replace")) % WORD_ROWS,
        zlib.crc32(word[:STEM_LETTERS].encode(errors="replace")) % STEM_ROWS,
        LANGUAGE_OF.get(word, -1),
    )


WORD_ROWS_OF = Remembered(word_rows)


def read_words(text: str) -> np.ndarray:
    """One row (word, stem, language) for each word of the text."""
    return np.array(list(map(WORD_ROWS_OF.__getitem__, WORDS.findall(text.lower()))), np.int32).reshape(-1, 3)


def language(words: np.ndarray) -> int:
    votes = np.bincount(words[:, 2] + 1, minlength=len(LANGUAGES) + 1)[1:]
    return int(votes.argmax())


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


class ToxicityModel:
    """Embeddings, filters of several widths, max pooling and a logistic layer."""

    def __init__(self) -> None:
        draw = np.random.default_rng(11)
        self.words = draw.normal(0, 0.01, (WORD_ROWS, DIMENSIONS)).astype(np.float32)
        self.stems = draw.normal(0, 0.01, (STEM_ROWS, DIMENSIONS)).astype(np.float32)
        # filters[w] has WIDTHS[w] blocks of (dimensions, filters).
        self.filters = [draw.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for block in self.filters:
            block[0, 0] += 0.5
        self.weights = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias = -1.0
        self.thresholds = [0.5] * len(LANGUAGES)
        self.fitted = False

    def pool(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter (0 at least), its place, and the embedded
        text, which ends with blank words for the wide filters."""
        text = np.zeros((len(words) + max(WIDTHS) - 1, DIMENSIONS), np.float32)
        text[: len(words)] = self.words[words[:, 0]] + self.stems[words[:, 1]]
        if not len(words):
            return np.zeros(len(self.weights), np.float32), np.zeros(len(self.weights), int), text
        best, places = [], []
        for block in self.filters:
            response = sum(text[k : k + len(words)] @ part for k, part in enumerate(block))
            place = response.argmax(0)
            places.append(place)
            best.append(response[place, np.arange(FILTERS)])
        return np.maximum(np.concatenate(best), 0), np.concatenate(places), text

    def probability(self, words: np.ndarray) -> float:
        z = float(self.pool(words)[0] @ self.weights) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, words: np.ndarray) -> float:
        """Probability, shifted so that the language's threshold is THRESHOLD."""
        if not self.fitted:
            return 0.0
        p = min(max(self.probability(words), 1e-9), 1 - 1e-9)
        z = logit(p) - logit(self.thresholds[language(words)]) + logit(THRESHOLD)
        return float(1 / (1 + np.exp(-z)))

    def parameters(self) -> np.ndarray:
        """All parameters in rows of DIMENSIONS, the vectors of words and stems first."""
        rest = np.concatenate([*(block.ravel() for block in self.filters), self.weights, [self.bias]])
        rest = np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)
        return np.concatenate([self.words, self.stems, rest]).astype(np.float32)

    def set_parameters(self, rows: np.ndarray) -> None:
        self.words, self.stems, rest = np.split(rows.astype(np.float32), [WORD_ROWS, WORD_ROWS + STEM_ROWS])
        sizes = [block.size for block in self.filters]
        *filters, self.weights, last = np.split(rest.ravel(), np.cumsum([*sizes, len(self.weights)]))
        self.filters = [flat.reshape(block.shape) for flat, block in zip(filters, self.filters, strict=True)]
        self.bias = float(last[0])

    def start_from_ratios(self, seen: np.ndarray, totals: np.ndarray) -> None:
        """Set the first place of each vector to the shrunk log ratio of the word's
        frequencies in toxic and other documents. ``seen`` has the documents of either
        label with each word, then with each stem; ``totals`` all documents."""
        n = seen.sum(0)
        ratio = np.log((seen[1] + 1) / (totals[1] + 2)) - np.log((seen[0] + 1) / (totals[0] + 2))
        start = ratio * n / (n + SHRINK)
        self.words[:, 0] += start[:WORD_ROWS]
        self.stems[:, 0] += start[WORD_ROWS:]

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epoch: int) -> None:
        """Stochastic gradient steps; a pooled response passes its error to the
        words at its place only."""
        rate = RATE / (1 + epoch)
        for i in np.random.default_rng(5 + epoch).permutation(len(texts)):
            words = texts[i]
            best, places, text = self.pool(words)
            z = float(best @ self.weights) + self.bias
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[i]
            if abs(error) < 0.02:
                continue
            passed = np.where(best > 0, error * self.weights, 0)
            self.weights -= rate * error * best / (1 + np.linalg.norm(best))
            self.bias -= rate * error
            for f in np.flatnonzero(passed):
                block, column = self.filters[f // FILTERS], f % FILTERS
                for k in range(len(block)):
                    at = places[f] + k
                    if at < len(words):
                        step = rate * passed[f] * block[k, :, column]
                        block[k, :, column] -= rate * 0.1 * passed[f] * text[at]
                        self.words[words[at, 0]] -= step
                        self.stems[words[at, 1]] -= step

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> None:
        """Choose the thresholds by these texts, each with its weight."""
        p = np.array([self.probability(words) for words in texts])
        self.choose_thresholds(p, np.array([language(words) for words in texts]), labels, weights, np.ones(len(p)))

    def choose_thresholds(self, p: np.ndarray, spoken: np.ndarray, labels: np.ndarray, weights: np.ndarray, texts: np.ndarray) -> None:
        """For each language, the threshold with the fewest errors by weight, in the middle
        of its gap; a missed toxic text counts twice; few texts of a language take that of
        all. ``texts`` is how many each entry stands for."""

        def threshold(of: np.ndarray) -> float:
            order = np.argsort(p[of])
            ranked, toxic, clean = (x[of][order] for x in (p, weights * labels, weights * (1 - labels)))
            cuts = np.concatenate([[0.02], (ranked[1:] + ranked[:-1]) / 2, [0.98]])
            errors = 2 * np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
            best = np.flatnonzero(np.isclose(errors, errors.min()))
            return float(np.clip(cuts[best[len(best) // 2]], 0.02, 0.98))

        common = threshold(np.ones(len(p), bool))
        for k in range(len(LANGUAGES)):
            of = spoken == k
            enough = min((texts * labels)[of].sum(), (texts * (1 - labels))[of].sum()) >= 4
            self.thresholds[k] = threshold(of) if enough else common


def read_texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(words.as_py(), np.int32).reshape(-1, 3) for words in batch.column("words")]


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(words, label, part, draw) of every labelled document outside the held-out fold."""
    marked = labels.where((bucket_of_id(HELD_OUT_FOLDS) != 1) & F.col("toxic").isin(0, 1))
    marked = marked.select("doc_id", F.col("toxic").cast("int").alias("label"), F.xxhash64("doc_id", F.lit("toxic")).alias("draw"))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(marked, "doc_id")
    kept = ["label", "part", "draw"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [read_words(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *(batch.column(c) for c in kept)], ["words", *kept])

    parts = texts.select("text", "label", F.pmod("draw", F.lit(10)).alias("part"), "draw")
    return stage(parts.mapInArrow(extract, "words binary, label int, part long, draw long"), "labelled-words")


def documents_with_words(known: DataFrame) -> np.ndarray:
    """For either label, the number of documents with each word, then with each stem."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, WORD_ROWS + STEM_ROWS), np.int64)
        for batch in batches:
            for words, label in zip(read_texts(batch), batch.column("label").to_pylist(), strict=True):
                seen[label][np.unique(words[:, 0])] += 1
                seen[label][np.unique(words[:, 1]) + WORD_ROWS] += 1
        label, row = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(row), pa.array(seen[label, row])], ["label", "row", "n"])

    # One row for each label and row of the model at most.
    found = known.mapInArrow(count, "label long, row long, n long").groupBy("label", "row").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros((2, WORD_ROWS + STEM_ROWS))
    seen[found["label"].to_numpy(), found["row"].to_numpy()] = found["n"].to_numpy()
    return seen


def train_epoch(model: ToxicityModel, known: DataFrame, tasks: int, epoch: int) -> None:
    """Every task trains the model on its own documents; the changes of a row are
    averaged over the tasks that changed it."""
    shared = known.sparkSession.sparkContext.broadcast(model.parameters())
    values = [f"v{i}" for i in range(DIMENSIONS)]

    def train(group: pa.Table) -> pa.Table:
        own = ToxicityModel()
        own.set_parameters(shared.value.copy())
        rows = [(text, label) for batch in group.sort_by([("draw", "ascending"), ("words", "ascending")]).to_batches()
                for text, label in zip(read_texts(batch), batch.column("label").to_pylist(), strict=True)]
        own.train([text for text, _ in rows], np.array([label for _, label in rows]), epoch)
        change = np.rint((own.parameters() - shared.value).astype(np.float64) * STEPS).astype(np.int64)
        row = np.flatnonzero(change.any(1))
        return pa.table([pa.array(row), *(pa.array(change[row, i]) for i in range(DIMENSIONS))], ["row", *values])

    # More partitions than groups, so that few groups share one.
    dealt = known.withColumn("task", F.pmod(F.shiftright("draw", 8), F.lit(tasks))).repartition(4 * tasks, "task")
    changes = dealt.groupBy("task").applyInArrow(train, "row long, " + ", ".join(f"{v} long" for v in values))
    # One row for each row of the model at most.
    found = changes.groupBy("row").agg(F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(v) for v in values]).toArrow()
    rows = shared.value.copy()
    rows[found["row"].to_numpy()] += np.stack([found[v].to_numpy() / found["n"].to_numpy() / STEPS for v in values], 1)
    model.set_parameters(rows)
    shared.unpersist()


def set_thresholds(model: ToxicityModel, known: DataFrame) -> None:
    """Choose each language's threshold by all of these documents."""
    shared = known.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = read_texts(batch)
            p = [round(shared.value.probability(words) * CUTS) for words in texts]
            spoken = [language(words) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(spoken, pa.int64()), pa.array(p, pa.int64()), batch.column("label")], ["language", "p", "label"]
            )

    # Counts by language, probability in steps, and label.
    found = known.mapInArrow(judge, "language long, p long, label int").groupBy("p", "language", "label").count()
    counts = found.orderBy("p", "language", "label").toArrow()
    spoken, p, labels, n = (counts[c].to_numpy() for c in ("language", "p", "label", "count"))
    model.choose_thresholds(p / CUTS, spoken, labels, n, n)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> ToxicityModel:
    """Fit on all labelled documents outside the held-out fold."""
    known = labelled_words(docs, labels)
    back = F.col("part") >= HELD_BACK
    counts = {(r.back, r.label): r.n for r in known.groupBy(back.alias("back"), "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    model = ToxicityModel()
    if len({label for _, label in counts}) < 2:
        return model
    # With too few documents all serve both ends.
    fitted, judged = (known.where(~back), known.where(back)) if len(counts) == 4 else (known, known)
    totals = np.array([sum(n for (held, k), n in counts.items() if k == label and not (held and len(counts) == 4)) for label in (0, 1)])
    model.start_from_ratios(documents_with_words(fitted), totals)
    for epoch in range(EPOCHS):
        train_epoch(model, fitted, -(-int(totals.sum()) // rows_per_task), epoch)
    set_thresholds(model, judged)
    model.fitted = True
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(read_words(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        score, "doc_id long, score double"
    )


def acceptable_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below THRESHOLD, with all their columns; each row is
    judged by its own text, whatever its id."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fine = [shared.value.score(read_words(text.as_py())) < THRESHOLD for text in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1], names).filter(pa.array(fine, pa.bool_()))

    return docs.select("*", text_or_empty()).mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(docs, learn_toxicity(docs, table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        (bucket_of_id(HELD_OUT_FOLDS) == 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
