"""Damaged conversations, repaired at the least cost.

Rows that are blank or repeat an earlier row have to go. What is left must
read as a conversation: an optional system turn, then user and assistant in
turn. The cheapest way there keeps, deletes, reroles or inserts turns (see
:mod:`policyflow.llm.role_grammar`), and an audit string tells what was done.

Odd rows: null roles and texts count as empty; rows are taken in order of
turn, null turns first, then of role and text; rows with a null conversation
id form one conversation; an empty table gives no rows. Other columns are not
read.

A conversation is one output value, so its rows meet in one task; they are
gathered with partial aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm.role_grammar import DELETE, repair
from policyflow.llm.tables import text_or_empty

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
# Neighbouring role initials that a conversation may hold.
LEGAL = {"su", "ua", "au"}
NAMES = {"u": "user", "a": "assistant"}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
TURN = [("role", pa.string()), ("text", pa.string())]
REPAIRED = ", ".join(f"{name} long" for name in COUNTS) + ", audit string, turns array<struct<role: string, text: string>>"


def repaired_conversation(rows: list[dict]) -> dict:
    """Faults, edits and repaired turns of one conversation's rows, given in order."""
    numbers = {row["turn"] for row in rows} - {None}
    seen: set[tuple[str, str]] = set()
    faults = []
    for row in rows:
        turn, text = (row["role"], row["text"]), row["text"].rstrip(SPACES)
        fault = None
        if not text:
            fault = "blank"
        elif turn in seen:
            fault = "duplicate"
        elif not text.endswith(SENTENCE_ENDS):
            fault = "truncated"
        faults.append(fault)
        seen.add(turn)
    initials = [row["role"][:1] for row in rows]
    found = repair(initials, [f in ("blank", "duplicate") for f in faults], [f == "truncated" for f in faults])
    turns = []
    for row, roles, edit in zip(rows, found.roles, re.findall("I*([^I])", found.audit), strict=True):
        if edit != DELETE:
            new = row["role"] if edit == "K" else NAMES[roles[-1]]
            roles = roles[:-1]
        turns += [{"role": NAMES[r], "text": ""} for r in roles]
        if edit != DELETE:
            turns.append({"role": new, "text": row["text"]})
    turns += [{"role": NAMES[r], "text": ""} for r in found.last]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("blank"),
        "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False)),
        "cost": found.cost,
        "audit": found.audit,
        "turns": turns,
    }


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``, with or without rows in
    ``turns``: its faults, the cost and audit of its repair, and the repaired turns."""
    row = F.struct(F.col("turn").cast("long").alias("turn"), text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    missing = conversations.select("conv_id").distinct().withColumn("row", F.lit(None))
    # Nulls aren't gathered, so a conversation without rows has an empty list.
    gathered = (
        turns.select("conv_id", row.alias("row"))
        .unionByName(missing)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    id_type = gathered.schema["conv_id"].dataType.simpleString()

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.int64()] * len(COUNTS), pa.string(), pa.list_(pa.struct(TURN))]
        names = [*COUNTS, "audit", "turns"]
        for batch in batches:
            found = [repaired_conversation(rows.as_py()) for rows in batch.column(1)]
            columns = [pa.array([one[name] for one in found], kind) for name, kind in zip(names, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *names])

    return gathered.mapInArrow(mend, f"conv_id {id_type}, {REPAIRED}")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair report with a digest of the repaired turns in place of them."""
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    digest = F.sha2(F.array_join(lines, "\n").cast("binary"), 256)
    return repair_conversations(turns, conversations).withColumn("repaired_sha256", digest).drop("turns")
