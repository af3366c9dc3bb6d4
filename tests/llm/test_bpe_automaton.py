"""The automaton against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from policyflow.llm.bpe_automaton import TokenAutomaton, token_digests
from policyflow.llm.token_pieces import PieceEncoder, read_tokenizer, stretches

# Invented texts with runs of white space, control strings and rare characters.
TEXTS = [
    "",
    " ",
    "a\n b  c\t \td \n\n e ",
    "it's we'll THEY'RE 'quoted'  ",
    "x<|endoftext|> y<|endoftext|>",
    "naïve Straße 東京 🙂🙂 ​\xa0 \x85 z\x00�",
    "a" * 5000 + " " * 700 + "!" * 900 + "é" * 300,
    "word " * 40000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def automaton():
    return TokenAutomaton(read_tokenizer())


def test_same_ids_as_the_library(library, automaton):
    draw = random.Random(5)
    letters = ["a", "e", "t", "h", "in", "er", " ", "  ", "\n", "é", "1", "'s", ".", "ß", "\t", "A", "aa", "the"]
    texts = TEXTS + ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(4000)]
    whole = automaton.encode_many(texts)
    by_piece = PieceEncoder(automaton.encode_many).text_ids(texts)
    for text, ids, pieced in zip(texts, whole, by_piece, strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert np.frombuffer(pieced, "<u4").tolist() == expected, text[:80]
        assert automaton.decode(expected) == library.decode(expected, skip_special_tokens=False) == text


def test_stretches_keep_the_text():
    text = "ab  c d\n" * 50000
    assert "".join(stretches(text)) == text and len(list(stretches(text))) > 3


def test_documents_match_the_library(spark, library):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    docs = spark.read.parquet(folder).withColumn("n_tokens", F.lit("clash"))
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    rows = token_digests(docs, read_tokenizer()).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = texts[r.doc_id]
        ids = library.encode(text, add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_digests(docs.limit(0), read_tokenizer()).collect() == []
