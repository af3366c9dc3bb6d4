"""The filter audit against plain filtering in every order."""

import random
import re
from itertools import permutations

from policyflow.llm.filter_audit import FILTERS, audit_filters, difference, union


def test_merges_match_sets():
    draw = random.Random(3)
    for _ in range(300):
        lists = [sorted(draw.sample(range(60), draw.randrange(40))) for _ in range(draw.randrange(6))]
        lists += [list(range(100, 100 + draw.randrange(50)))]
        assert union(lists) == sorted(set().union(*lists))
        assert difference(lists[0], lists[-1]) == sorted({*lists[0]} - {*lists[-1]})
        assert difference(lists[0], union(lists[1:])) == sorted({*lists[0]}.difference(*lists[1:]))


def plain_failures(rows):
    firsts = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        first = firsts.get(text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first is not None and (doc_id is None or first < doc_id),
        }
        found.append({name for name, failed in fails.items() if failed})
    return found


def test_audit_matches_plain_filtering(spark):
    # Invented texts that fail none, some or all of the filters, and odd rows.
    draw = random.Random(8)
    texts = [None, "", "\x0b \x1c", "short", "É" * 30 + "ABC", "LOUD $$$ " * 200]
    for _ in range(60):
        words = [f"{draw.choice('aAé')}w{draw.randrange(400)}" for _ in range(draw.choice([50, 120, 300]))]
        texts.append(" ".join(words) + draw.choice(["", "", " 5 % off"]))
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None, ""])) for i in range(400)]
    rows += [(7, "short", "en"), (None, "short", "en"), (None, "only here", "en"), *rows[5:9]]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 400, 2)]
    fails = plain_failures(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, fails int").repartition(5)
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    marks = {doc_id: (quality == 1, toxic == 1) for doc_id, quality, toxic in labels}
    expected, shares = {}, {}
    for part in {lang or "" for *_, lang in rows}:
        members = [(doc_id, failed) for (doc_id, _, lang), failed in zip(rows, fails, strict=True) if (lang or "") == part]
        for order in permutations(FILTERS):
            kept = members
            for step, name in enumerate(order, 1):
                removed = [m for m in kept if name in m[1]]
                kept = [m for m in kept if name not in m[1]]
                all_failing = [m for m in members if name in m[1]]
                lost = [sum(marks.get(doc_id, (0, 0))[i] for doc_id, _ in removed) for i in (0, 1)]
                alone = sum(failed == {name} for _, failed in members)
                expected[part, "".join(order), step] = (len(kept), len(removed), len(all_failing) - len(removed), alone, *lost)
                shares[part, name] = shares.get((part, name), 0) + len(removed)
    assert len(got) == len(expected) == 3 * 600
    for r in got:
        assert expected[r.part, r.filter_order, r.step] == (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost)
        assert r.shapley == shares[r.part, r.filter_order[r.step - 1]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).collect() == []
    one = audit_filters(spark.createDataFrame([(1, "word", "en")], docs.schema), labels).collect()
    assert len(one) == 600
    assert {r.kept for r in one} == {0, 1}
