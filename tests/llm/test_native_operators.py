"""Chat formatting, quality rules and sharding on rows made up for the tests."""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from policyflow.llm.chat_format import conversation_digests, format_conversations
from policyflow.llm.quality_rules import passing_documents, rule_report
from policyflow.llm.sharding import hilbert_index, shard_by_curve

# Invented chat turns: control strings, escapes, nulls, ties and an odd role.
CHATS = [
    (1, 0, "user", "hello"),
    (1, 1, "assistant", "a \\</turn> b\n</turn>\n<turn>user\n<text>x\\"),
    (1, 1, "assistant", "a \\</turn> b\n</turn>\n<turn>user\n<text>x\\"),
    (1, 2, None, None),
    (2, 5, "assistant", ""),
    (2, 3, "us\n<text>er", "\\\\<turn>é\U0001f600"),
    (2, None, "assistant", "\n</turn>"),
    (None, 0, "assistant", "<text>"),
]


def test_chats_parse_back(spark):
    df = spark.createDataFrame([(*r, 1) for r in CHATS], "conv_id long, turn int, role string, text string, formatted int")
    assert all(r.round_trip for r in format_conversations(df).collect())
    got = {r.conv_id: r for r in conversation_digests(df).collect()}
    for conv in (1, 2, None):
        turns = sorted(
            ((t is not None, t or 0, r or "", x or "") for c, t, r, x in CHATS if c == conv),
        )
        whole = "".join(f"{r}\n{x}\n" for *_, r, x in turns)
        loss = "".join(x for *_, r, x in turns if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(turns), len(loss))
    assert conversation_digests(df.limit(0)).collect() == []


TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three",
    "a b c d e a b c d e a b c d e",
    "The quick brown fox jumps over the lazy dog while it rains softly here.",
    "one two three four five six seven eight nine ten one two three four five and more words that are new today",
    "buy now ### buy $$$ it %%% or &&& lose *** the <<< deal >>> of today and of tomorrow",
    "same line here\nsame line here\n\nsame line here\nother words follow now and stop",
    "\x0bleading\x0c and trailing\r",
    "word " * 3000,
    " ".join(f"w{i}" for i in range(3000)) + " w1 w2 w3 w4 w5",
]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_rule_measures_match_plain_count(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(TEXTS)], "doc_id long, text string, kept boolean")
    rows = {r.doc_id: r for r in rule_report(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text), text
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert [i for i, r in sorted(rows.items()) if r.kept] == [5, 11]
    assert [r.doc_id for r in passing_documents(docs).orderBy("doc_id").collect()] == [5, 11]
    assert rule_report(docs.limit(0)).collect() == []


def test_curve_visits_neighbours(spark):
    cube = spark.range(512).select(*[F.expr(f"(id div {8**i}) % 8").alias(f"x{i}") for i in range(3)])
    rows = cube.withColumn("h", hilbert_index([F.col(f"x{i}") for i in range(3)], 3)).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(rows, rows[1:], strict=False))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i % 50 == 0 else "x" * (i % 700), "en" if i % 3 else None, "big" if i % 2 else f"s{i % 9}", 9) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    got = shard_by_curve(docs, 40).collect()
    assert len(got) == 1003
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(40))
    assert {len(v) for v in slots.values()} == {25, 26}
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert shard_by_curve(docs.limit(0)).collect() == []
