"""Fact rows: one claim per processed row with its customer and region keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.operators.dimensions import attach_customer_id, attach_region_id
from policyflow.operators.keys import with_gapless_ids
from policyflow.operators.stamps import ntz_literal

FACT_MEASURES = ["charges", "charges_bucket", "risk_score", "pipeline_version"]


def loaded_at(load_time: datetime):
    return ntz_literal(load_time).alias("loaded_at")


def fact_projection(processed: DataFrame, load_time: datetime) -> DataFrame:
    """Fact measures of each row plus a constant ``loaded_at``, keyed by row."""
    return processed.select(*domain.ROW_KEY, *FACT_MEASURES, loaded_at(load_time))


def customer_key_lookup(processed: DataFrame, customers: DataFrame) -> DataFrame:
    """Each row's customer_id, keyed by (source_file, line_no)."""
    rows = processed.select(*domain.ROW_KEY, *domain.PROFILE_KEYS)
    return attach_customer_id(rows, customers).select(*domain.ROW_KEY, "customer_id")


def region_key_lookup(processed: DataFrame, regions: DataFrame) -> DataFrame:
    """Each row's region_id, keyed by (source_file, line_no)."""
    rows = processed.select(*domain.ROW_KEY, "region")
    return attach_region_id(rows, regions).select(*domain.ROW_KEY, "region_id")


def fact_claims(
    processed: DataFrame, customers: DataFrame, regions: DataFrame, load_time: datetime
) -> DataFrame:
    """The fact table: claim_id numbers rows 1..N in (source_file, line_no) order;
    repeated rows stay and share their customer."""
    rows = processed.select(
        *domain.ROW_KEY, *domain.PROFILE_KEYS, "region", *FACT_MEASURES
    )
    rows = with_gapless_ids(rows, "source_file", "line_no", "claim_id")
    rows = attach_region_id(rows, regions)
    rows = attach_customer_id(rows, customers)
    return rows.select(
        "claim_id",
        "customer_id",
        "region_id",
        *FACT_MEASURES,
        loaded_at(load_time),
    )
