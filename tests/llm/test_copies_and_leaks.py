"""Near copies and benchmark passages against brute force, on invented texts."""

import random

import numpy as np
import pytest

from policyflow.llm import decontamination, near_copies
from policyflow.llm.near_copies import near_copy_groups, one_of_each, registers, shingles, shorter, similarity


def text_of(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def changed(draw, text, n):
    words = text.split()
    for i in draw.sample(range(len(words)), n):
        words[i] = f"changed{draw.getrandbits(40)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(4)
    texts = [text_of(draw, draw.randint(3, 300)) for _ in range(60)]
    base = text_of(draw, 400)
    texts += [base] * 30 + [changed(draw, base, draw.randint(1, 8)) for _ in range(80)]
    for t in texts[:20]:
        texts += [t, t.upper() + "!", changed(draw, t, 1)]
    # Texts that repeat a passage, and the same texts without the repeats.
    for t in texts[20:40]:
        passage = " ".join(t.split()[:20])
        texts += [t + f" {passage}" * 10, changed(draw, t, 1) + f" {passage}" * 9]
    return texts + [None, "", None, "one two", "one two", "word " * 500, "word " * 600]


def test_registers_estimate_similarity():
    draw = np.random.default_rng(1)
    agree = 0
    for _ in range(60):
        pool = draw.integers(0, 2**63, 100).astype(np.uint64)
        one, other = np.sort(pool[:90]), np.sort(pool[10:])  # 80 of 100 shared
        first = registers(np.concatenate([one, other]), np.ones(180), np.repeat([0, 1], 90), 2)
        agree += (first[0] == first[1]).mean()
    assert abs(agree / 60 - 0.8) < 0.02


def probability_jaccard(x, y):
    """The definition, term by term."""
    every = x.keys() | y.keys()
    return sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in every) for i in x.keys() & y.keys())


def test_similarity_matches_definition():
    draw = np.random.default_rng(5)
    for _ in range(100):
        x, y = ({int(k): int(draw.integers(1, 6)) for k in draw.choice(30, 20, replace=False)} for _ in range(2))
        parts = [np.array(list(part), np.uint32) for text in (x, y) for part in (text.keys(), text.values())]
        assert similarity(*parts) == pytest.approx(probability_jaccard(x, y))


def test_shingles_that_are_equal_once_cut_count_as_one():
    found = np.array([5, 7 << 32, (7 << 32) + 1, 9 << 32], np.uint64)
    short, weights = (np.frombuffer(part, np.uint32).tolist() for part in shorter(found, np.array([1, 2, 3, 4])))
    assert (short, weights) == ([0, 7, 9], [1, 5, 4])
    assert shorter(found[:0], np.zeros(0, np.int64)) == (b"", b"")


def test_groups_match_brute_force(spark, corpus):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(corpus)], "doc_id long, text string, group_id long")
    sets = [dict(zip(*(part.tolist() for part in shingles(t or "")), strict=True)) for t in corpus]
    group = list(range(len(corpus)))
    for i in range(len(corpus)):
        for j in range(i):
            same = (corpus[i] or "") == (corpus[j] or "")
            if group[i] != group[j] and (same or probability_jaccard(sets[i], sets[j]) >= 0.8 - 1e-9):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.group_id for r in near_copy_groups(docs).collect()}
    assert [got[i] for i in range(len(corpus))] == group
    assert sorted(r.doc_id for r in one_of_each(docs).collect()) == sorted(set(group))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_copy_groups(docs).collect() == []
    assert decontamination.find_passages(docs, items).collect() == []


def test_passages_with_replaced_words(spark):
    draw = random.Random(8)
    items = [text_of(draw, n) for n in (15, 20, 40, 57)]
    docs = [text_of(draw, 300) for _ in range(40)] + [None, ""]
    expected = set()
    for i in range(0, 40, 2):
        item = items[i % 4]
        # Up to one word in ten is replaced.
        part = changed(draw, item, i % 3 * len(item.split()) // 20).upper()
        docs[i] = docs[i][:600] + ". " + part + ", " + docs[i][600:]
        expected.add((i, i % 4))
    docs.append(" ".join(items[0].split()[:6]))  # too short to count
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_passages(frame, bench).collect()}
    assert got == expected
    assert decontamination.clean_documents(frame, bench).count() == len(docs) - len(expected)


def test_short_items(spark):
    draw = random.Random(3)
    items = [text_of(draw, n) for n in (4, 9, 10, 15)]
    parts = [*items, changed(draw, items[1], 1)]
    words = items[3].split()
    words[2] = words[12] = "changed"
    docs = [f"{text_of(draw, 50)} {part} {text_of(draw, 50)}" for part in [*parts, " ".join(words)]]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_passages(frame, bench).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (3, 3), (5, 3)}


def test_one_of_each_with_repeated_and_null_ids(spark):
    rows = [(7, "a b c d e f", 1), (7, "a b c d e f", 2), (None, "a b c d e f", 3), (None, "u v w", 4), (None, "u v w", 5), (7, "x y z", 6)]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("a b c d e f", 7), ("u v w", None), ("x y z", 7)]


def test_a_text_in_many_pairs_is_listed_once(spark, monkeypatch):
    draw = random.Random(8)
    base = text_of(draw, 60)
    docs = spark.createDataFrame([(i, base if i < 6 else text_of(draw, 60)) for i in range(12)], "doc_id long, text string")
    pairs = spark.createDataFrame([(a, b) for b in range(12) for a in range(b)], "a long, b long")
    kept, stage = {}, near_copies.stage

    def counted(table, purpose):
        staged = stage(table, purpose)
        kept[purpose] = staged.count()
        return staged

    monkeypatch.setattr(near_copies, "stage", counted)
    found = near_copies.similar(pairs, near_copies.sketches(docs)).collect()
    assert {(r.a, r.b) for r in found} == {(a, b) for b in range(6) for a in range(b)}
    assert kept == {"pairs": 66, "compared-texts": 12}
