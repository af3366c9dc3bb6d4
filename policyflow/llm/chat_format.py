"""Chat conversations as training text that parses back to the same turns.

A turn is written as::

    <turn>role
    <text>text
    </turn>

Each turn is rendered as it is, parsed again and compared with its source.
Where they differ, because the role or text holds strings that the grammar
uses, every such string gets a backslash in front, which the parser takes off
again. Texts that cause no conflict stay exactly as written.

The loss mask has an entry per turn: how many characters of the turn to skip
and how many to train on (none for turns that are not the assistant's).

Odd rows: null roles and texts count as empty; turns that repeat a number are
ordered by role, then text; null turn numbers come first; rows with a null
conversation id form one conversation; an empty table gives no rows. Other
columns of the input are not read.

A conversation is one output value, so its turns meet in one task; they are
gathered with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
CONTROLS = (TURN, TEXT, END)
ESCAPE = "\\"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one backslash before each control string."""
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(ESCAPE + control))
    return text


def unescape(text: Column) -> Column:
    """Take one backslash away before each control string."""
    for control in CONTROLS:
        text = F.replace(text, F.lit(ESCAPE + control), F.lit(control))
    return text


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(f"\n{TEXT}"), text, F.lit(f"\n{END}\n"))


def turn_bodies(formatted: Column) -> Column:
    """The turns of a formatted text, each without its end mark."""
    pieces = F.split(formatted, rf"\Q\n{END}\n\E".replace(r"\n", "\n"), -1)
    return F.slice(pieces, 1, F.size(pieces) - 1)


def parse_body(body: Column) -> Column:
    """(role, text) of one turn, escapes removed."""
    text_mark = f"\n{TEXT}"
    role = F.substring_index(body, text_mark, 1)
    text = F.substr(body, F.length(role) + F.lit(len(text_mark) + 1))
    return F.struct(
        unescape(F.substr(role, F.lit(len(TURN) + 1))).alias("role"), unescape(text).alias("text")
    )


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    return F.transform(turn_bodies(formatted), parse_body)


def render_turn(turn: Column) -> Column:
    """Render one turn, escaped only if it would not parse back to itself."""
    plain = render(turn["role"], turn["text"])
    same = parse(plain) == F.array(F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    return F.when(same, plain).otherwise(render(escape(turn["role"]), escape(turn["text"])))


def mask_body(body: Column) -> Column:
    """(skip, take): the characters of a turn to pass over, then those to train on."""
    start = F.length(F.substring_index(body, f"\n{TEXT}", 1)) + F.lit(len(f"\n{TEXT}"))
    trained = body.startswith(f"{TURN}{TRAINED_ROLE}\n{TEXT}")
    return F.struct(
        start.alias("skip"), F.when(trained, F.length(body) - start).otherwise(F.lit(0)).alias("take")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask, round_trip.

    ``round_trip`` tells whether the formatted text parses back to the source.
    """
    turn = F.struct(
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    written = gathered.withColumn("formatted", F.array_join(F.transform("_turns", render_turn), ""))
    source = F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return written.select(
        "conv_id",
        "formatted",
        F.transform(turn_bodies(F.col("formatted")), mask_body).alias("loss_mask"),
        (parse(F.col("formatted")) == source).alias("round_trip"),
    )


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    taken = F.zip_with(
        turn_bodies(formatted), loss_mask, lambda body, m: unescape(F.substr(body, m["skip"] + F.lit(1), m["take"]))
    )
    return F.array_join(taken, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of every formatted conversation, read back from the
    formatted text and its loss mask."""
    formatted = format_conversations(turns)
    read = formatted.withColumn("_turns", parse(F.col("formatted"))).withColumn(
        "_loss", masked_text(F.col("formatted"), F.col("loss_mask"))
    )
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "round_trip",
    )
