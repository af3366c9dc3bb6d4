"""Both classifiers: accuracy on the held-out fold, and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from policyflow.llm import quality_classifier, toxicity


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize(
    ("query", "label"), [(quality_classifier.document_quality, "quality"), (toxicity.document_toxicity, "toxic")]
)
def test_held_out_accuracy(spark, query, label):
    labels = spark.read.parquet(f"{folder('sf0.1')}/labels.parquet")
    scored = query(spark, folder("sf0.1")).join(labels, "doc_id").where("held_out").collect()
    table = {(t, p): sum(r[label] == t and r.predicted == p for r in scored) for t in (0, 1) for p in (0, 1)}
    print(label, table)
    assert all(0 <= r.score <= 1 for r in scored)
    # About one toxic document in twelve holds no toxic word.
    assert table[1, 1] >= 0.85 * (table[1, 1] + table[1, 0])
    assert table[0, 0] >= 0.9 * (table[0, 0] + table[0, 1]), table


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "a\x00b ퟿", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1, None), (3, None, 1)], "doc_id long, quality int, toxic int")
    good = quality_classifier.score_quality(docs, quality_classifier.learn_quality(docs, labels))
    toxic = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    assert {r.score for r in good.collect()} == {0.5}
    assert {r.score for r in toxic.collect()} == {0.0}
    none = docs.where(F.lit(False))
    assert toxicity.acceptable_documents(none, toxicity.ToxicityModel()).collect() == []
    assert toxicity.acceptable_documents(docs, toxicity.ToxicityModel()).count() == 3


def test_a_balanced_sample_keeps_the_shares_of_the_labels(spark):
    """Texts that tell nothing get the share of good documents, however few are drawn."""
    docs = spark.range(4000).selectExpr("id as doc_id", "'the same words' as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 > 0) as quality")
    for rows in (400, 8000):
        model = quality_classifier.learn_quality(docs, labels, rows)
        assert model.score("the same words") == pytest.approx(0.9, abs=0.03)


def test_toxicity_threshold_counts_errors_by_weight():
    model = toxicity.ToxicityModel()
    model.probability = lambda words: len(words) / 10
    texts = [np.full((n, 3), -1, np.int32) for n in (1, 2, 3, 4, 5, 6)]
    labels = np.array([0, 0, 1, 0, 1, 1])
    model.calibrate(texts, labels, np.ones(6))
    assert model.thresholds[0] == pytest.approx(0.25)
    model.calibrate(texts, labels, np.where(labels == 1, 0.2, 1.8))
    assert model.thresholds[0] == pytest.approx(0.45)


def test_toxicity_learns_from_every_labelled_document(spark):
    """Each made-up word marks a few documents only, and several tasks share the training."""
    docs = spark.range(900).selectExpr("id as doc_id", "concat('some text ', int(id / 2) % 30, if(id % 2 = 1, 'bad', 'good')) as text")
    model = toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as toxic"), 40)
    scores = {kind: [model.score(toxicity.read_words(f"some text {i}{kind}")) for i in range(30)] for kind in ("bad", "good")}
    assert min(scores["bad"]) > max(scores["good"])
