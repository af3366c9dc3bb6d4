"""Shared pieces of the DuckDB oracle queries that state, in plain SQL over
the landing tables (views policy_rows, raw_lines and landed_files), what the
jobs compute. Tests run both and compare.
"""

from __future__ import annotations


def folder(expr: str) -> str:
    """The path up to its last '/'."""
    return f"regexp_replace({expr}, '/[^/]*$', '')"


def norm(expr: str) -> str:
    """ASCII spaces stripped at both ends, lower-cased."""
    return f"lower(trim({expr}, ' '))"


def round2(expr: str) -> str:
    """Half-up rounding of a double to cents, on its shortest decimal text
    (the same digits Spark rounds); NaN and infinities pass through."""
    return (
        f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(ROUND(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END"
    )


VALID = (
    "age IS NOT NULL AND bmi IS NOT NULL AND charges IS NOT NULL "
    "AND smoker IS NOT NULL AND region IS NOT NULL "
    "AND NOT isnan(bmi) AND NOT isnan(charges) "
    "AND age > 0 AND age <= 120 AND bmi > 0 AND charges > 0"
)

RISK_RAW = (
    "(bmi * CAST(0.3 AS DOUBLE) + CASE WHEN lower(trim(smoker, ' ')) = 'yes' THEN 50 ELSE 0 END)"
    " + age * CAST(0.2 AS DOUBLE)"
)
RISK = round2(RISK_RAW)

BMI_CATEGORY = (
    "CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'normal' "
    "WHEN bmi < 30 THEN 'overweight' ELSE 'obese' END"
)
AGE_GROUP = (
    "CASE WHEN age < 25 THEN 'young adult' WHEN age < 40 THEN 'adult' "
    "WHEN age < 60 THEN 'middle_aged' ELSE 'senior' END"
)
CHARGES_BUCKET = (
    "CASE WHEN charges < 5000 THEN 'low' WHEN charges < 15000 THEN 'medium' "
    "WHEN charges < 30000 THEN 'high' ELSE 'very_high' END"
)

# The latest raw snapshot: folder of the newest non-empty .csv data file under
# the raw root (ties to the greater path), its name stamp, and the run and load
# times of the daily schedule (an hour and ninety minutes after the stamp).
LATEST_SNAPSHOT = f"""
latest AS (
  SELECT {folder('path')} AS snapshot,
         try_strptime(regexp_extract({folder('path')}, 'insurance_([0-9]{{8}}_[0-9]{{6}})$', 1), '%Y%m%d_%H%M%S') AS stamp
  FROM landed_files
  WHERE path LIKE 's3a://landing-raw/%'
    AND regexp_extract(path, '[^/]*$') LIKE '%.csv'
    AND regexp_extract(path, '[^/]*$') NOT LIKE '.%'
    AND size_bytes > 0
  ORDER BY modified_at DESC, path DESC
  LIMIT 1
),
run AS (
  SELECT snapshot,
         strftime(stamp + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS run_text,
         stamp + INTERVAL 1 HOUR AS run_ts,
         stamp + INTERVAL 90 MINUTE AS load_ts
  FROM latest
)"""

# The snapshot before the latest one, by folder name, among valid stamps.
PREVIOUS_SNAPSHOT = f"""
previous AS (
  SELECT max(f) AS snapshot,
         try_strptime(regexp_extract(max(f), 'insurance_([0-9]{{8}}_[0-9]{{6}})$', 1), '%Y%m%d_%H%M%S') AS stamp
  FROM (
    SELECT DISTINCT {folder('path')} AS f
    FROM landed_files
    WHERE path LIKE 's3a://landing-raw/%'
      AND regexp_extract(path, '[^/]*$') LIKE '%.csv'
      AND regexp_extract(path, '[^/]*$') NOT LIKE '.%'
      AND size_bytes > 0
      AND regexp_matches({folder('path')}, '/insurance_[0-9]{{8}}_[0-9]{{6}}$')
      AND try_strptime(regexp_extract({folder('path')}, 'insurance_([0-9]{{8}}_[0-9]{{6}})$', 1), '%Y%m%d_%H%M%S') IS NOT NULL
  ) d, latest
  WHERE f < latest.snapshot
),
prev_run AS (
  SELECT snapshot,
         strftime(stamp + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS run_text,
         stamp + INTERVAL 1 HOUR AS run_ts,
         stamp + INTERVAL 90 MINUTE AS load_ts
  FROM previous
)"""


def processed_cte(name: str, run_cte: str) -> str:
    """Validated, enriched rows of the snapshot named in ``run_cte``."""
    return f"""
{name} AS (
  SELECT source_file, line_no, age, {norm('sex')} AS sex, bmi, children,
         {norm('smoker')} AS smoker, {norm('region')} AS region, charges,
         {BMI_CATEGORY} AS bmi_category, {AGE_GROUP} AS age_group, {RISK} AS risk_score,
         {CHARGES_BUCKET} AS charges_bucket, {run_cte}.run_text AS ingestion_timestamp,
         '1.0.0' AS pipeline_version, {run_cte}.load_ts AS load_ts
  FROM policy_rows, {run_cte}
  WHERE {folder('source_file')} = {run_cte}.snapshot AND {VALID}
)"""


def dims_ctes(prefix: str, processed: str) -> str:
    """Customer and region dimensions over ``processed``, first-seen numbering."""
    return f"""
{prefix}_firsts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY age, sex, bmi, smoker, children ORDER BY source_file, line_no) AS k
  FROM {processed}
),
{prefix}_customers AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS BIGINT) AS customer_id,
         age, age_group, sex, bmi, bmi_category, smoker, children,
         CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_ts, source_file, line_no
  FROM {prefix}_firsts WHERE k = 1
),
{prefix}_rfirsts AS (
  SELECT region, source_file, line_no,
         ROW_NUMBER() OVER (PARTITION BY region ORDER BY source_file, line_no) AS k
  FROM {processed}
),
{prefix}_regions AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS BIGINT) AS region_id, region AS region_name
  FROM {prefix}_rfirsts WHERE k = 1
)"""


def facts_cte(name: str, processed: str, customers: str, regions: str) -> str:
    """Facts of ``processed`` keyed against the given dimensions."""
    return f"""
{name} AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.source_file, p.line_no) AS BIGINT) AS claim_id,
         c.customer_id, r.region_id, p.charges, p.charges_bucket, p.risk_score, p.pipeline_version,
         p.load_ts AS loaded_at, p.source_file, p.line_no
  FROM {processed} p
  LEFT JOIN {customers} c
    ON p.age IS NOT DISTINCT FROM c.age AND p.sex IS NOT DISTINCT FROM c.sex
   AND p.bmi IS NOT DISTINCT FROM c.bmi AND p.smoker IS NOT DISTINCT FROM c.smoker
   AND p.children IS NOT DISTINCT FROM c.children
  LEFT JOIN {regions} r ON p.region = r.region_name
)"""


# The latest snapshot's processed rows, dimensions and facts, as one WITH list.
STAR = (
    "WITH "
    + LATEST_SNAPSHOT
    + ","
    + processed_cte("processed", "run")
    + ","
    + dims_ctes("dim", "processed")
    + ","
    + facts_cte("facts", "processed", "dim_customers", "dim_regions")
)
