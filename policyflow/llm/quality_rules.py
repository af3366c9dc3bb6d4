"""Quality rules for documents, run as a short-circuit cascade.

Each rule is one condition on the text. On a sample of the documents every
rule's running time and the share of documents it rejects are measured, and
the rules are ordered by rejections per second. A document leaves the cascade
at its first failed rule, so the cheap and decisive rules spare most of the
junk the dear ones. The order changes the running time only, never which
documents pass.

All rules are DataFrame expressions over a single text.

Odd rows: a null or empty text has no words and is rejected; repeated rows are
judged alike; an empty table gives no rows. Other columns are kept by
``passing_documents`` and not read by ``rule_report``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.tables import GAP, table, text_or_empty
from policyflow.session import stage

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SAMPLE_ROWS = 2000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP, -1), "")


def word_chars(text: Column) -> Column:
    return F.length(F.translate(text, SPACES, "")).cast("bigint")


def symbol_count(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, SPACES, "")) > 0)


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    return let(lines_with_words(text), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


def repeated_words(word_list: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur twice or more.

    Windows are compared by a 64-bit hash. Only texts with a repeated window
    are sorted to find where the repeats lie.
    """

    def covered(starts: Column) -> Column:
        # Each start covers up to the next start, the last one a whole window.
        gaps = F.zip_with(
            starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window))
        )
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)

    def starts_of_repeats(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return let(
            ordered,
            lambda rows: F.sort_array(
                F.transform(
                    F.filter(
                        rows,
                        lambda row, i: (F.get(rows, i - 1)["key"] == row["key"]).eqNullSafe(True)
                        | (F.get(rows, i + 1)["key"] == row["key"]).eqNullSafe(True),
                    ),
                    lambda row: row["at"],
                )
            ),
        )

    def from_keys(keys: Column) -> Column:
        unique = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.when(unique, F.lit(0).cast("bigint")).otherwise(let(starts_of_repeats(keys), covered))

    def from_hashes(hashes: Column) -> Column:
        count = F.size(hashes) - F.lit(window - 1)
        keys = F.transform(
            F.slice(hashes, 1, F.greatest(count, F.lit(0))),
            lambda key, i: F.xxhash64(key, *[F.get(hashes, i + F.lit(k)) for k in range(1, window)]),
        )
        return let(keys, from_keys)

    return let(F.transform(word_list, lambda w: F.xxhash64(w)), from_hashes)


def rules(text: Column) -> dict[str, Column]:
    """For each rule, whether the text fails it."""
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))
    return {
        "too_few_words": F.size(words(text)) < MIN_WORDS,
        "repeated_words": let(
            words(text), lambda w: repeated_words(w) * F.lit(100) > F.size(w) * F.lit(MAX_REPEATED_PERCENT)
        ),
        # More than one symbol for ten words.
        "symbols": let(words(text), lambda w: symbol_count(text) * F.lit(10) > F.size(w)),
        # Over 40 % of the lines repeat an earlier line.
        "repeated_lines": let(
            lines_with_words(text), lambda x: (F.size(x) - F.size(F.array_distinct(x))) * F.lit(5) > F.size(x) * F.lit(2)
        ),
        # Over 40 % of the characters that are not space are capital letters.
        "capitals": capitals * F.lit(5) > word_chars(text) * F.lit(2),
        # A mean word length that running text doesn't have.
        "word_length": let(
            words(text), lambda w: (word_chars(text) < F.size(w) * F.lit(2)) | (word_chars(text) > F.size(w) * F.lit(15))
        ),
    }


def cascade_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample of about ``sample_rows``."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = stage(docs.select(text_or_empty().alias("text")).sample(share, seed=7), "rule-sample")
    worth = {}
    for name, fails in rules(F.col("text")).items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(fails)).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(worth, key=lambda name: (-worth[name], name))


def first_failed_rule(text: Column, order: list[str]) -> Column:
    """The name of the first rule in ``order`` that the text fails, or null."""
    checks = rules(text)
    failed = F.when(checks[order[0]], F.lit(order[0]))
    for name in order[1:]:
        failed = failed.when(checks[name], F.lit(name))
    return failed


def passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    return docs.where(first_failed_rule(text_or_empty(), cascade_order(docs)).isNull())


def rule_report(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, the verdict and the first failed rule."""
    order = cascade_order(docs)
    text = F.col("_text")
    measures = let(
        words(text), lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), repeated_words(w).alias("n_repeat_words"))
    )
    measured = docs.select("doc_id", text_or_empty().alias("_text")).withColumn("_m", measures)
    base_failed = (F.col("_m.n_words") < MIN_WORDS) | (
        F.col("_m.n_repeat_words") * 100 > F.col("_m.n_words") * MAX_REPEATED_PERCENT
    )
    # The two base rules are known from the measures; the others are asked in turn.
    others = [name for name in order if name not in ("too_few_words", "repeated_words")]
    return measured.select(
        "doc_id",
        F.col("_m.n_words").alias("n_words"),
        word_chars(text).alias("word_chars"),
        symbol_count(text).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        F.col("_m.n_repeat_words").alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        F.when(base_failed, F.lit("base")).otherwise(first_failed_rule(text, others)).alias("failed_rule"),
    ).withColumn("kept", F.col("failed_rule").isNull())


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return rule_report(table(spark, data_dir, "documents"))
