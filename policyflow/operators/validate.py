"""Validation of policy rows: critical fields present and values in range.

Validation runs before normalisation and does not inspect text: 'y', ' YES ',
'' and a region of spaces all pass. NaN counts as missing (a NaN compares
greater than any number in Spark, so the range test alone would keep it);
+Infinity is in range.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow import domain

log = logging.getLogger(__name__)


def _present(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def critical_present(df: DataFrame, columns: Sequence[str] = domain.CRITICAL_COLUMNS) -> Column:
    """True when every column in ``columns`` is non-null and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & _present(df, c)
    return cond


def in_range(
    age: str = "age",
    bmi: str = "bmi",
    charges: str = "charges",
    age_min_exclusive: int = domain.AGE_MIN_EXCLUSIVE,
    age_max_inclusive: int = domain.AGE_MAX_INCLUSIVE,
) -> Column:
    """``age_min < age <= age_max AND bmi > 0 AND charges > 0`` (null if any is null)."""
    return (
        (F.col(age) > age_min_exclusive)
        & (F.col(age) <= age_max_inclusive)
        & (F.col(bmi) > 0)
        & (F.col(charges) > 0)
    )


def is_valid(df: DataFrame, critical: Sequence[str] = domain.CRITICAL_COLUMNS) -> Column:
    """The full validation rule as one boolean column (never null)."""
    return F.coalesce(critical_present(df, critical) & in_range(), F.lit(False))


def drop_null_critical(df: DataFrame, columns: Sequence[str] = domain.CRITICAL_COLUMNS) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``columns``; other nulls stay."""
    return df.where(critical_present(df, columns))


def filter_valid_ranges(df: DataFrame) -> DataFrame:
    """Keep rows with 0 < age <= 120, bmi > 0 and charges > 0; null or NaN drops."""
    cond = in_range() & ~F.isnan("bmi") & ~F.isnan("charges")
    return df.where(F.coalesce(cond, F.lit(False)))


def validate_policies(df: DataFrame, critical: Sequence[str] = domain.CRITICAL_COLUMNS) -> DataFrame:
    """Rows passing :func:`is_valid`, schema unchanged, repeated rows kept."""
    return df.where(is_valid(df, critical))


def observe_validation(
    df: DataFrame, name: str = "validation", critical: Sequence[str] = domain.CRITICAL_COLUMNS
) -> tuple[DataFrame, Observation, DataFrame]:
    """Validate while counting rows in and rows valid in the same pass.

    Returns (valid rows, observation, all rows with the count attached). The
    counts become available from ``observation.get`` after the first action on
    the valid rows, so logging costs no extra scan.
    """
    obs = Observation(name)
    flagged = df.withColumn("_valid", is_valid(df, critical))
    observed = flagged.observe(
        obs, F.count(F.lit(1)).alias("rows_read"), F.count_if("_valid").alias("rows_valid")
    )
    valid = observed.where("_valid").drop("_valid")
    return valid, obs, observed


def log_validation_counts(counts: dict, label: str = "validation") -> dict:
    rows_read = int(counts.get("rows_read", 0) or 0)
    rows_valid = int(counts.get("rows_valid", 0) or 0)
    out = {"rows_read": rows_read, "rows_valid": rows_valid, "rows_dropped": rows_read - rows_valid}
    log.info("%s: %d in, %d valid, %d dropped", label, rows_read, rows_valid, rows_read - rows_valid)
    return out


def validation_counts(df: DataFrame) -> DataFrame:
    """One row: rows_read, rows_valid, rows_dropped and rows_written (= rows_valid)."""
    valid = is_valid(df)
    return df.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(valid).alias("rows_valid")
    ).select(
        "rows_read",
        "rows_valid",
        (F.col("rows_read") - F.col("rows_valid")).alias("rows_dropped"),
        F.col("rows_valid").alias("rows_written"),
    )


def validation_counts_by(df: DataFrame, *keys: Column | str, critical: Sequence[str] = domain.CRITICAL_COLUMNS) -> DataFrame:
    """rows_read, rows_valid and rows_dropped per group of ``keys``."""
    valid = is_valid(df, critical)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(valid).alias("rows_valid")
    ).withColumn("rows_dropped", F.col("rows_read") - F.col("rows_valid"))


# Quarantine reasons, in the order they are tested.
INVALID_REASONS = [
    "null_age",
    "null_bmi",
    "null_charges",
    "null_smoker",
    "null_region",
    "nan_bmi",
    "nan_charges",
    "age_out_of_range",
    "bmi_not_positive",
    "charges_not_positive",
]


def invalid_reason() -> Column:
    """The first validation rule a row breaks, or null if it passes."""
    tests = [
        F.col("age").isNull(),
        F.col("bmi").isNull(),
        F.col("charges").isNull(),
        F.col("smoker").isNull(),
        F.col("region").isNull(),
        F.isnan("bmi"),
        F.isnan("charges"),
        (F.col("age") <= domain.AGE_MIN_EXCLUSIVE) | (F.col("age") > domain.AGE_MAX_INCLUSIVE),
        F.col("bmi") <= 0,
        F.col("charges") <= 0,
    ]
    expr = None
    for reason, test in zip(INVALID_REASONS, tests):
        expr = F.when(test, reason) if expr is None else expr.when(test, reason)
    return expr


def invalid_row_reasons(df: DataFrame) -> DataFrame:
    """Every row validation drops, keyed by (source_file, line_no), with its reason."""
    return df.select(*domain.ROW_KEY, invalid_reason().alias("reason")).where(F.col("reason").isNotNull())
