"""Premiums against claims, and the premium to expect, in the latest snapshot."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions import normalized
from policyflow.operators import checks
from policyflow.operators.validate import validate_policies
from policyflow.plans import sql_parts as sql
from policyflow.plans.daily import DailyRun, rows_in_folder
from policyflow.sources import tables


def rows_with_claims(run: DailyRun) -> DataFrame:
    """The latest snapshot's rows with their ``claim_amount``, null if there is none."""
    claims = rows_in_folder(tables.claim_amounts(run.spark, run.data_dir), run.snapshot)
    return run.snapshot_rows().join(claims, domain.ROW_KEY, "left")


def expect_ratio_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether premium divided by claim amount keeps to the agreed bounds."""
    rows = rows_with_claims(DailyRun(spark, data_dir))
    return checks.expect_ratio_between(rows, "charges", "claim_amount", *domain.CLAIM_RATIO_BOUNDS)


def loss_ratio_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims paid as a share of the premium, for each region.

    Policies whose claims are unknown are counted, but left out of both totals.
    """
    rows = validate_policies(rows_with_claims(DailyRun(spark, data_dir)))
    known = F.col("claim_amount").isNotNull() & ~F.isnan("claim_amount")
    return (
        rows.groupBy(normalized("region").alias("region_name"))
        .agg(
            F.count(F.lit(1)).alias("policy_count"),
            F.count_if(~known).alias("unknown_claims"),
            F.sum(F.when(known, F.col("charges"))).alias("total_charges"),
            F.sum(F.when(known, F.col("claim_amount"))).alias("total_claims"),
        )
        .withColumn("loss_ratio", F.col("total_claims") / F.col("total_charges"))
    )


def fitted(rows: DataFrame, target: str, inputs: list[str], name: str) -> DataFrame:
    """Add ``name``: ``target`` by ordinary least squares on a constant and ``inputs``.

    One aggregate gathers means, spreads and correlations; the driver solves a
    system as large as the number of inputs. Inputs that are constant or follow
    from others don't disturb the fit.
    """
    columns = [*inputs, target]
    size = len(columns)
    sums = [F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)]
    sums += [
        F.covar_pop(columns[i], columns[j]).alias(f"cov_{i}_{j}") for i in range(size) for j in range(i, size)
    ]
    got = rows.agg(*sums).first()
    means = [got[f"mean_{i}"] or 0.0 for i in range(size)]
    cov = np.array([[got[f"cov_{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(size)] for i in range(size)])
    spread = np.sqrt(np.diag(cov))[:-1]
    spread[spread == 0] = 1.0
    scaled = cov[:-1, :-1] / np.outer(spread, spread)
    weights = np.linalg.lstsq(scaled, cov[:-1, -1] / spread, rcond=1e-12)[0] / spread
    value = F.lit(means[-1])
    for column, mean, weight in zip(inputs, means, weights, strict=False):
        value = value + F.lit(float(weight)) * (F.col(column) - F.lit(mean))
    return rows.withColumn(name, value)


def expected_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """The premium to expect for each policy, from BMI, age and smoking."""
    finite = [F.abs(c) < F.lit(float("inf")) for c in ("bmi", "charges")]
    rows = validate_policies(DailyRun(spark, data_dir).snapshot_rows()).where(finite[0] & finite[1])
    smokes = (normalized("smoker") == domain.SMOKER_YES).cast("double")
    inputs = rows.select(*domain.ROW_KEY, "charges", "bmi", F.col("age").cast("double").alias("age"), smokes.alias("smokes"))
    found = fitted(inputs, "charges", ["bmi", "age", "smokes"], "expected_charges")
    return found.select(*domain.ROW_KEY, "charges", "expected_charges")


# DuckDB statements of the results above.

_WITH_CLAIMS = "WITH " + sql.LATEST_SNAPSHOT + f""",
found AS (
  SELECT p.*, c.claim_amount FROM policy_rows p
  JOIN latest ON {sql.folder('p.source_file')} = latest.snapshot
  LEFT JOIN claim_amounts c ON c.source_file = p.source_file AND c.line_no = p.line_no
)"""

EXPECT_RATIO_BETWEEN_SQL = _WITH_CLAIMS + """,
ratios AS (
  SELECT CASE WHEN isnan(charges) OR isnan(claim_amount) OR claim_amount = 0
                OR (isinf(charges) AND isinf(claim_amount)) THEN NULL
              ELSE charges / claim_amount END AS ratio
  FROM found
)
SELECT COUNT(*) AS row_count, COUNT(*) - COUNT(ratio) AS null_count,
       COUNT(*) FILTER (WHERE ratio < 0.5 OR ratio > 20) AS violations,
       COUNT(*) FILTER (WHERE ratio < 0.5 OR ratio > 20) = 0 AS passed
FROM ratios
"""

LOSS_RATIO_BY_REGION_SQL = _WITH_CLAIMS + f""",
known AS (
  SELECT {sql.norm('region')} AS region_name, charges,
         CASE WHEN NOT isnan(claim_amount) THEN claim_amount END AS claim
  FROM found WHERE {sql.VALID}
)
SELECT region_name, COUNT(*) AS policy_count, COUNT(*) - COUNT(claim) AS unknown_claims,
       SUM(charges) FILTER (WHERE claim IS NOT NULL) AS total_charges, SUM(claim) AS total_claims,
       SUM(claim) / SUM(charges) FILTER (WHERE claim IS NOT NULL) AS loss_ratio
FROM known GROUP BY 1
"""
