"""Document quality by a naive Bayes support vector machine.

A text's features are the byte trigrams that occur in it and the share of its
passages that repeat earlier ones, as indicators. Each indicator is scaled by
the log ratio of its frequencies in good and bad documents, and a linear
model with hinge loss is fitted by dual coordinate descent. Margins become
probabilities through a logistic curve fitted on documents held back.

The fit takes at most SAMPLE_ROWS labelled documents; executors extract the
features and the fit gets indicator numbers only. Scoring reads every text.

Odd rows: a null or empty text has no features and gets the score of the
model's bias; without usable labels of both kinds every score is 0.5; repeated
rows score alike; an empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.labelled import labelled_sample
from policyflow.llm.tables import bucket_of_id, table, text_or_empty

SAMPLE_ROWS = 6000
BITS = 18
REPEAT_STEPS = 11
FEATURES = (1 << BITS) + REPEAT_STEPS
PASSAGE_BYTES = 32
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5


def features(text: str) -> np.ndarray:
    """The numbers of the text's indicators, ascending."""
    data = np.frombuffer(text.encode(errors="replace"), np.uint8)
    if len(data) < 3:
        return np.zeros(0, np.int32)
    letters = data.astype(np.uint32)
    grams = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16
    found = np.unique((grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int32)
    return np.append(found, np.int32((1 << BITS) + repeat_step(data)))


def repeat_step(data: np.ndarray) -> int:
    """Tenths of the text's passages that repeat earlier ones, rounded down.

    Passages are compared by hash, at the places that the hash itself selects.
    """
    hashes, width, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < PASSAGE_BYTES and len(hashes) > width:
        hashes = hashes[:-width] + np.uint64(factor) * hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    hashes = hashes ^ hashes >> np.uint64(29)
    chosen = hashes[hashes % np.uint64(4) == 0]
    return int(10 * (1 - len(np.unique(chosen)) / len(chosen))) if len(chosen) else 0


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, costs: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Weights of a linear hinge-loss model over scaled unit-length indicator
    rows, by dual coordinate descent; the last weight is the bias. ``costs``
    says how much each row's loss counts."""
    weights = np.zeros(len(scale) + 1)
    dual = np.zeros(len(rows))
    values = [scale[r] / max(1e-9, np.linalg.norm(scale[r])) for r in rows]
    squares = np.array([v @ v + 1 for v in values])
    draw = np.random.default_rng(3)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            margin = signs[i] * (weights[rows[i]] @ values[i] + weights[-1])
            new = min(max(dual[i] + (1 - margin) / squares[i], 0), costs[i])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                dual[i] = new
    return weights


def fit_logistic(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps.

    Labels are drawn in a little from 0 and 1, so a clean split stays finite.
    """
    target = np.where(labels == 1, 1 - 1 / (weights @ labels + 2), 1 / (weights @ (1 - labels) + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, x.T @ (weights * (target - p)) - 1e-3 * beta), -2, 2)
    return float(beta[0]), float(beta[1])


@dataclass
class QualityModel:
    scale: np.ndarray  # log ratio of each indicator's frequencies
    weights: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        values = self.scale[found]
        return float(self.weights[found] @ values) / max(1e-9, np.linalg.norm(values)) + float(self.weights[-1])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))


def fit_quality(rows: list[np.ndarray], labels: np.ndarray, held_back: np.ndarray, weights: np.ndarray) -> QualityModel:
    """The model from indicator rows; rows marked ``held_back`` set the curve."""
    model = QualityModel(np.zeros(FEATURES), np.zeros(FEATURES + 1))
    if len(set(labels[~held_back])) < 2 or len(set(labels[held_back])) < 2:
        held_back = np.zeros(len(labels), bool)
    if len(set(labels)) < 2:
        return model
    fitted = [r for r, h in zip(rows, held_back, strict=True) if not h]
    good = labels[~held_back] == 1
    counts = [np.bincount(np.concatenate([r for r, g in zip(fitted, good, strict=True) if g == k]), minlength=FEATURES) + 1.0 for k in (False, True)]
    model.scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    model.weights = fit_hinge(fitted, np.where(good, 1, -1), model.scale, weights[~held_back])
    curve = held_back if held_back.any() else ~held_back
    margins = np.array([model.margin(r) for r, c in zip(rows, curve, strict=True) if c])
    model.slope, model.offset = fit_logistic(margins, labels[curve], weights[curve])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "quality", bucket_of_id(HELD_OUT_FOLDS) != 0, sample_rows)

    kept = ["label", "part", "weight"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), *(batch.column(c) for c in kept)], ["found", *kept]
            )

    rows = sample.mapInArrow(extract, "found binary, label int, part long, weight double").collect()
    rows.sort(key=lambda r: (r.part, r.label, r.found))  # the same fit however the rows arrive
    return fit_quality(
        [np.frombuffer(r.found, np.int32) for r in rows],
        np.array([r.label for r in rows], int),
        np.array([r.part >= 8 for r in rows], bool),
        np.array([r.weight for r in rows], float),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): the probability that each whole text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        score, "doc_id long, score double"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = table(spark, data_dir, "documents")
    scored = score_quality(docs, learn_quality(docs, table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        (bucket_of_id(HELD_OUT_FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
