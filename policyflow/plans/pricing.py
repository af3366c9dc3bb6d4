"""Premium curves, tables and their changes over the stored snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policyflow.operators import premiums, rate_table
from policyflow.plans import sql_parts as sql
from policyflow.plans.daily import DailyRun


def monotone_premium_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The premium curve closest to the latest snapshot that never falls with age."""
    return premiums.monotone_premium_by_age(DailyRun(spark, data_dir).processed())


def premium_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each region's premiums have shifted from one snapshot to the next."""
    return premiums.premium_drift(DailyRun(spark, data_dir).policy_rows)


def rate_table_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot's premiums for publication, small groups hidden."""
    return rate_table.rate_table(DailyRun(spark, data_dir).processed())


# DuckDB statements of the results above.

# The fitted value of an age is the highest, over all earlier starts, of the
# lowest mean that a run of ages from there through this age can have.
MONOTONE_PREMIUM_BY_AGE_SQL = "WITH " + sql.LATEST_SNAPSHOT + "," + sql.processed_cte("processed", "run") + """,
ages AS (
  SELECT age, COUNT(*) AS n, SUM(charges) AS total FROM processed WHERE NOT isinf(charges) GROUP BY age
),
runs AS (
  SELECT a.age AS first, b.age AS last, SUM(m.total) / SUM(m.n) AS mean
  FROM ages a JOIN ages b ON a.age <= b.age JOIN ages m ON m.age BETWEEN a.age AND b.age GROUP BY 1, 2
),
lowest AS (SELECT age, first, MIN(mean) AS mean FROM ages JOIN runs ON first <= age AND last >= age GROUP BY 1, 2)
SELECT age, n AS policy_count, total / n AS avg_charges, MAX(mean) AS fitted_charges
FROM ages JOIN lowest USING (age) GROUP BY ALL
"""

PREMIUM_DRIFT_SQL = f"""
WITH days AS (
  SELECT snapshot, LAG(snapshot) OVER (ORDER BY snapshot) AS previous_snapshot
  FROM (SELECT DISTINCT {sql.folder('source_file')} AS snapshot FROM policy_rows)
),
valid AS (
  SELECT {sql.norm('region')} AS region_name, {sql.folder('source_file')} AS snapshot, charges FROM policy_rows WHERE {sql.VALID}
),
pairs AS (
  SELECT region_name, snapshot, previous_snapshot, charges, 1 AS is_new FROM valid JOIN days USING (snapshot)
  UNION ALL
  SELECT region_name, days.snapshot, previous_snapshot, charges, 0 FROM valid JOIN days ON valid.snapshot = previous_snapshot
),
sums AS (
  SELECT *, SUM(is_new) OVER upto AS new, SUM(1 - is_new) OVER upto AS old, SUM(is_new) OVER line AS all_new, SUM(1 - is_new) OVER line AS all_old
  FROM pairs
  WINDOW line AS (PARTITION BY region_name, snapshot), upto AS (PARTITION BY region_name, snapshot ORDER BY charges)
)
SELECT region_name, snapshot, previous_snapshot, MAX(ABS(new / all_new - old / all_old)) AS drift
FROM sums WHERE all_new > 0 AND all_old > 0 GROUP BY ALL
"""
