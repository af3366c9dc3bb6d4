"""Conversation repair against a search through all edits of short conversations."""

import hashlib
import itertools
import random
import re

from policyflow.llm.conversation_repair import repair_conversations, repair_digests, repaired_conversation
from policyflow.llm.role_grammar import repair

TALK = re.compile("(s?(ua)+)?")


def best_by_search(initials, must_go, truncated, most_inserts):
    """Least (cost, audit) over every edit of every row and every insertion."""
    found = None
    choices = [["D"] if gone else ["D", "K", "Ru", "Ra"] for gone in must_go]
    spots = len(initials) + 1
    fills = [f for n in range(most_inserts + 1) for f in itertools.combinations_with_replacement(range(spots), n)]
    for edits in itertools.product(*choices):
        for fill in fills:
            for given in itertools.product("ua", repeat=len(fill)):
                roles, audit, cost = "", "", 0
                for spot in range(spots):
                    new = "".join(r for at, r in zip(fill, given, strict=True) if at == spot)
                    roles, audit, cost = roles + new, audit + "I" * len(new), cost + 2 * len(new)
                    if spot < len(initials):
                        edit = edits[spot]
                        audit += edit[0]
                        roles += {"D": "", "K": initials[spot]}.get(edit, edit[1:])
                        cost += {"D": 3, "K": 0, "R": 2}[edit[0]] + (truncated[spot] and edit != "D")
                if TALK.fullmatch(roles) and (found is None or (cost, audit) < found[:2]):
                    found = (cost, audit, roles)
    return found


def test_repair_is_the_cheapest():
    draw = random.Random(5)
    cases = [list(roles) for n in range(4) for roles in itertools.product("suax", repeat=n)]
    for initials in cases:
        gone = [draw.random() < 0.2 for _ in initials]
        cut = [draw.random() < 0.3 for _ in initials]
        found = repair(initials, gone, cut)
        assert (found.cost, found.audit, "".join(found.roles) + found.last) == best_by_search(initials, gone, cut, 3)


def turn(number, role, text):
    return {"turn": number, "role": role, "text": text}


def test_faults_and_repaired_turns():
    # Invented turns with every fault.
    rows = [
        turn(None, "system", "Be kind."),
        turn(1, "user", "Hello?"),
        turn(2, "user", " \t"),
        turn(4, "assistant", "Hi! "),
        turn(4, "assistant", "Hi! "),
        turn(7, "tool", "and then"),
    ]
    got = repaired_conversation(rows)
    assert [got[name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [3, 1, 1, 1, 3]
    # The last row is deleted (3) rather than reroled, cut short and answered (5).
    assert (got["cost"], got["audit"]) == (9, "KKDKDD")
    assert got["turns"] == [{"role": r["role"], "text": r["text"]} for r in (rows[0], rows[1], rows[3])]
    empty = repaired_conversation([])
    assert (empty["gaps"], empty["cost"], empty["audit"], empty["turns"]) == (0, 0, "", [])


def test_long_conversation():
    rows = [turn(i, "ua"[i % 2], f"Turn {i}.") for i in range(20_000)]
    got = repaired_conversation([*rows[:9_999], *rows[10_000:]])
    assert (got["gaps"], got["cost"], got["illegal"]) == (1, 2, 1)
    assert len(got["audit"]) == len(got["turns"]) == 20_000


def test_report_covers_every_conversation(spark):
    rows = [
        (1, 1, "assistant", "Fine.", 0),
        (1, 0, "user", "How are you?", 0),
        (2, None, None, None, 0),
        (None, 0, "user", "Anyone?", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, rows int")
    known = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (3, 0), (None, 0)], "conv_id long, cost int")
    got = {r.conv_id: r for r in repair_digests(turns, known).collect()}
    assert set(got) == {1, 2, 3, None}
    assert {k: (r.cost, r.audit, r.blank) for k, r in got.items()} == {
        1: (0, "KK", 0), 2: (3, "D", 1), 3: (0, "", 0), None: (2, "KI", 0)
    }
    expected = hashlib.sha256(b"user:How are you?\nassistant:Fine.").hexdigest()
    assert got[1].repaired_sha256 == expected
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_conversations(turns.limit(0), known.limit(0)).collect() == []
