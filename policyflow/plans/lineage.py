"""Policies across daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policyflow.operators import development, lineage
from policyflow.plans.daily import DailyRun
from policyflow.session import stage
from policyflow.sources.tables import claim_amounts


def policy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow every policy from snapshot to snapshot, although the source has no
    policy key and values may change."""
    return lineage.policy_lineage(DailyRun(spark, data_dir).policy_rows)


def claims_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the claims of policies that began together grow from snapshot to snapshot,
    with the growth still to be expected."""
    followed = stage(policy_lineage(spark, data_dir), "lineage")
    return development.claims_development(followed, claim_amounts(spark, data_dir))
