"""Premium reports over a landing catalog folder, each a function of
(spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policyflow.operators import profiles, reports
from policyflow.operators.validate import validate_policies
from policyflow.plans import sql_parts as sql
from policyflow.plans.daily import DailyRun

# Oracle for the flagship report in DuckDB over the landing tables (views named
# policy_rows and landed_files): average premium and policy count per
# normalised region over the latest snapshot's valid rows.
AVG_CHARGES_BY_REGION_SQL = """
WITH latest AS (
  SELECT regexp_replace(path, '/[^/]*$', '') AS snapshot
  FROM landed_files
  WHERE path LIKE 's3a://landing-raw/%'
    AND regexp_extract(path, '[^/]*$') LIKE '%.csv'
    AND regexp_extract(path, '[^/]*$') NOT LIKE '.%'
    AND size_bytes > 0
  ORDER BY modified_at DESC, path DESC
  LIMIT 1
),
valid AS (
  SELECT p.*
  FROM policy_rows p, latest l
  WHERE regexp_replace(p.source_file, '/[^/]*$', '') = l.snapshot
    AND p.age IS NOT NULL AND p.bmi IS NOT NULL AND p.charges IS NOT NULL
    AND p.smoker IS NOT NULL AND p.region IS NOT NULL
    AND NOT isnan(p.bmi) AND NOT isnan(p.charges)
    AND p.age > 0 AND p.age <= 120 AND p.bmi > 0 AND p.charges > 0
)
SELECT lower(trim(region, ' ')) AS region_name,
       CAST(ROUND(CAST(CAST(AVG(charges) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_charges,
       COUNT(*) AS policy_count
FROM valid
GROUP BY 1
ORDER BY avg_charges DESC, region_name
"""


def avg_charges_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: average premium and policy count per normalised region
    over the latest snapshot's valid rows, highest average first."""
    run = DailyRun(spark, data_dir)
    return reports.avg_charges_by_region(validate_policies(run.snapshot_rows()))


def region_charges_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report for every snapshot folder at once."""
    run = DailyRun(spark, data_dir)
    return reports.region_charges_by_snapshot(validate_policies(run.policy_rows))


def charges_by_age_group_and_smoker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average premium and count per age group and normalised smoker text."""
    return reports.charges_by_age_group_and_smoker(DailyRun(spark, data_dir).processed())


def bmi_category_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each BMI class within each region in the latest snapshot."""
    return reports.bmi_category_mix_by_region(DailyRun(spark, data_dir).processed())


def risk_by_age_and_bmi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average risk score and count per age group and BMI class."""
    return reports.risk_by_age_and_bmi_band(DailyRun(spark, data_dir).processed())


def approx_charges_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 premium per region in the latest snapshot."""
    return profiles.approx_charges_quantiles(DailyRun(spark, data_dir).processed())


def approx_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customer profiles and exact valid rows per snapshot."""
    return profiles.approx_distinct_profiles(validate_policies(DailyRun(spark, data_dir).policy_rows))


# DuckDB oracles over the landing tables for the reports above.

REGION_CHARGES_BY_SNAPSHOT_SQL = f"""
SELECT {sql.folder('source_file')} AS snapshot, {sql.norm('region')} AS region_name,
       {sql.round2('AVG(charges)')} AS avg_charges, COUNT(*) AS policy_count
FROM policy_rows WHERE {sql.VALID} GROUP BY 1, 2
"""

_PROCESSED = "WITH " + sql.LATEST_SNAPSHOT + "," + sql.processed_cte("processed", "run")

CHARGES_BY_AGE_GROUP_AND_SMOKER_SQL = _PROCESSED + f"""
SELECT age_group, smoker, {sql.round2('AVG(charges)')} AS avg_charges, COUNT(*) AS policy_count
FROM processed GROUP BY 1, 2
"""

BMI_CATEGORY_MIX_BY_REGION_SQL = _PROCESSED + """
SELECT region AS region_name, bmi_category, COUNT(*) AS policy_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY region) AS share
FROM processed GROUP BY 1, 2
"""

RISK_BY_AGE_AND_BMI_BAND_SQL = _PROCESSED + """
SELECT age_group, bmi_category, AVG(risk_score) AS avg_risk, COUNT(*) AS policy_count
FROM processed GROUP BY 1, 2
"""


def charges_by_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average premium and policy count per number of dependants in the latest
    snapshot (null children form their own group)."""
    return reports.premium_summary(DailyRun(spark, data_dir).processed(), "children")


CHARGES_BY_CHILDREN_SQL = _PROCESSED + f"""
SELECT children, {sql.round2('AVG(charges)')} AS avg_charges, COUNT(*) AS policy_count
FROM processed GROUP BY 1
"""
