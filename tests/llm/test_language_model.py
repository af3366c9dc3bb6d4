"""The language model: plain counts by brute force, and better held-out scores."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from policyflow.llm.language_model import cell_scores, document_scores, learn, score_documents


def test_counts_match_and_held_out_texts_score_better(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    words = {
        d.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), d.text or "")) + [""] for d in docs
    }
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in words}
    counts = Counter(w for i, ws in words.items() if not held[i] for w in ws)
    total = sum(counts.values())
    rows = document_scores(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ws = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(ws), total)
        assert r.n_known == sum(w in counts for w in ws)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    out = [r for r in rows if r.held_out]
    mean = [sum(getattr(r, k) for r in out) / sum(r.n_tokens for r in out) for k in ("score", "base_score")]
    print(mean)
    assert mean[0] > mean[1]


def test_chances_sum_to_one(spark):
    """In each restaurant the known words and one unknown word share all probability."""
    # Words by context; a word is followed as often as it occurs.
    counts = np.array([[5, 1, 0, 2, 0], [1, 1, 40, 1, 0], [0, 40, 0, 3, 0], [2, 1, 3, 0, 0], [0, 0, 0, 0, 0]])
    cells = spark.createDataFrame([(c, w, int(counts[w, c])) for c in range(5) for w in range(5)], "context long, word long, n long")
    lone = (counts == 1).sum(0)
    words = [(w, int(counts[w].sum()), int(lone[w]), int(lone[w])) for w in range(5)]
    words = spark.createDataFrame(words, "word long, n long, above long, below long")
    tokens = int(counts.sum())
    for frequent in (1, 10, 1000):  # all words, some or none go to every task
        repeated, model = learn(cells, words, tokens, 4, frequent)
        scores = cell_scores(cells, repeated, model, tokens, 4, frequent).collect()
        assert len(scores) == 25
        # Five contexts, the last of them one that was never seen.
        assert sum(10**r.score for r in scores) == pytest.approx(5)


def test_every_word_has_its_own_followers(spark):
    """However many words there are, each one's usual follower is likely after it."""
    rows = [(i, f"first{i % 600} second{i % 600}") for i in range(12_000)]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # One of 600 beginnings, some of them rarer in training, then two words that are all but certain.
    assert len(got) == 12_000 and np.mean([r.score for r in got]) > -math.log10(600) - 0.5


def test_null_and_repeated_texts(spark):
    rows = [(i, "a b a c a b") for i in range(20)] + [(20, None), (21, "")]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == 22 and len({r.score for r in got.values()}) == 2
    assert got[20].n_tokens == got[21].n_tokens == 1


def test_no_rows(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
