"""Enrichment: normalised text, bands, risk score and lineage columns.

All additions are built-in column expressions, so the whole enrichment folds
into one projection inside the scan's whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions import age_group, bmi_category, charges_bucket, normalized, risk_score


def stamp_text(run_time: datetime) -> str:
    """The run time as 'yyyy-MM-dd HH:mm:ss' text (UTC wall time)."""
    return run_time.strftime("%Y-%m-%d %H:%M:%S")


def normalize_text(df: DataFrame, columns: Sequence[str] = domain.TEXT_COLUMNS) -> DataFrame:
    """Trim ASCII spaces and lower-case ``columns`` in place."""
    return df.withColumns({c: normalized(c) for c in columns})


def with_bmi_category(df: DataFrame) -> DataFrame:
    """Adds ``bmi_category``."""
    return df.withColumn("bmi_category", bmi_category("bmi"))


def with_age_group(df: DataFrame) -> DataFrame:
    """Adds ``age_group``."""
    return df.withColumn("age_group", age_group("age"))


def with_charges_bucket(df: DataFrame) -> DataFrame:
    """Adds ``charges_bucket``."""
    return df.withColumn("charges_bucket", charges_bucket("charges"))


def with_risk_score(df: DataFrame) -> DataFrame:
    """Adds ``risk_score``; the smoker text is normalised inside the expression."""
    return df.withColumn("risk_score", risk_score("bmi", "smoker", "age"))


def lineage_values(run_time: datetime | Column, version: str = domain.PIPELINE_VERSION) -> dict[str, Column]:
    """The lineage columns: ingestion time text and pipeline version.

    ``run_time`` is a fixed run time, or a column such as the micro-batch time.
    """
    if isinstance(run_time, Column):
        stamp = F.date_format(run_time, domain.STAMP_TEXT_FORMAT)
    else:
        stamp = F.lit(stamp_text(run_time))
    return {"ingestion_timestamp": stamp, "pipeline_version": F.lit(version)}


def with_lineage(df: DataFrame, run_time: datetime | Column, version: str = domain.PIPELINE_VERSION) -> DataFrame:
    """Adds ``ingestion_timestamp`` and ``pipeline_version``."""
    return df.withColumns(lineage_values(run_time, version))


def enrich_policies(
    df: DataFrame, run_time: datetime | Column, version: str = domain.PIPELINE_VERSION
) -> DataFrame:
    """Normalise text, then add bmi_category, age_group, risk_score,
    charges_bucket, ingestion_timestamp and pipeline_version, in that order.

    Row count is unchanged; the columns already on ``df`` keep their order.
    """
    normal = normalize_text(df)
    return normal.withColumns(
        {
            "bmi_category": bmi_category("bmi"),
            "age_group": age_group("age"),
            "risk_score": risk_score("bmi", "smoker", "age", normalize_smoker=False),
            "charges_bucket": charges_bucket("charges"),
            **lineage_values(run_time, version),
        }
    )
