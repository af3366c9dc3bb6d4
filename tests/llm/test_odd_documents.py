"""Filtering and sharding judge rows by their text where ids repeat or are null."""

import pytest

from policyflow.llm.chat_format import conversation_digests
from policyflow.llm.decontamination import clean_documents
from policyflow.llm.near_copies import one_of_each
from policyflow.llm.sharding import write_shards
from policyflow.llm.toxicity import acceptable_documents, learn_toxicity

PASSAGE = " ".join(f"question{i}" for i in range(30))
FINE = " ".join(f"plain{i}" for i in range(30))
# Invented documents: an id with two texts, two rows without an id, clashing columns.
ROWS = [(1, FINE, "en", "a", 7, 0), (1, PASSAGE, "en", "a", 7, 1), (None, PASSAGE, "de", None, 7, 2), (None, FINE + " more", None, "b", 7, 3), (2, None, "en", "b", 7, 4)]
SCHEMA = "doc_id long, text string, lang string, source string, row int, shard int"


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def kept(df):
    assert df.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    return sorted(r.shard for r in df.collect())


def test_benchmark_passages(spark, docs):
    benchmark = spark.createDataFrame([(5, PASSAGE)], "item_id long, text string")
    assert kept(clean_documents(docs, benchmark)) == [0, 3, 4]
    assert kept(clean_documents(docs.limit(0), benchmark)) == []


def test_toxic_documents(spark, docs):
    # Learned from invented texts: those that ask are marked as toxic.
    texts = [(i, PASSAGE if i % 2 else FINE) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, toxic int")
    model = learn_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), labels)
    assert kept(acceptable_documents(docs, model)) == [0, 3, 4]
    assert kept(acceptable_documents(docs.limit(0), model)) == []


def test_near_copies(docs):
    assert len(kept(one_of_each(docs))) == 3


def test_written_shards_hold_every_row(spark, scratch, docs):
    write_shards(docs, f"{scratch}/shards", 2)
    got = spark.read.parquet(f"{scratch}/shards").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted((r[0] or 0, r[1] or "") for r in ROWS)
    assert {r.row for r in got} == {7}
    assert sorted(r.slot for r in got) == [0, 0, 1, 1, 2]


def test_only_the_assistant_is_trained_on(spark):
    # An invented role that only begins with the assistant's.
    rows = [(1, 0, "assistant\nx", "no"), (1, 1, "assistant", "ok")]
    (got,) = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert (got.loss_chars, got.round_trip) == (2, True)
