"""The daily transform and the row-level operators over a landing catalog.

``run_transform`` is the job: choose the latest raw snapshot from the listing
(failing if there is none), read it with the fixed schema, validate, enrich and
write one Parquet folder ``transformed_<run time>``. Validation counts are
observed during the write, so the raw rows are scanned once.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from policyflow import domain
from policyflow.functions import age_group as age_group_expr
from policyflow.functions import bmi_category as bmi_category_expr
from policyflow.functions import charges_bucket as charges_bucket_expr
from policyflow.functions import risk_score as risk_score_expr
from policyflow.functions.paths import folder_of
from policyflow.operators import enrich, validate
from policyflow.plans import sql_parts as sql
from policyflow.plans.daily import DailyRun, processed_rows
from policyflow.session import new_run_dir, stage
from policyflow.sources import csv as csv_source
from policyflow.sources import files
from policyflow.sources import listing as listing_ops
from policyflow.sources import snapshots

log = logging.getLogger(__name__)


def run_transform(
    rows: DataFrame,
    processed_root: str,
    run_time: datetime,
    version: str = domain.PIPELINE_VERSION,
    critical: Sequence[str] = domain.CRITICAL_COLUMNS,
) -> tuple[str, dict]:
    """Validate and enrich ``rows`` (one raw snapshot) and write them as
    ``{processed_root}/transformed_<run time>``, replacing a folder of that
    name. Rows need all ``critical`` fields. Returns the folder and the rows read, valid, dropped and written."""
    valid, obs, _ = validate.observe_validation(rows, critical=critical)
    processed = enrich.enrich_policies(valid, run_time, version).select(*domain.PROCESSED_COLUMNS)
    folder = snapshots.snapshot_folder(processed_root, run_time)
    written = snapshots.write_snapshot(processed, folder)
    counts = validate.log_validation_counts(obs.get, "transform")
    counts["rows_written"] = written
    return folder, counts


def transform_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    processed_root: str,
    snapshot: str | None = None,
    complete_only: bool = False,
    run_time: datetime | None = None,
) -> tuple[str, dict]:
    """Run the transform on the latest raw snapshot of the landing catalog (or
    on ``snapshot``) as of ``run_time``, by default an hour after the snapshot's name
    stamp; with ``complete_only``, only folders holding their
    completion marker count as candidates."""
    run = DailyRun(spark, data_dir, snapshot_override=snapshot, complete_only=complete_only)
    log.info("transforming snapshot %s", run.snapshot)
    return run_transform(run.snapshot_rows(), processed_root, run_time or run.run_time())


def transform_landed_files(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    run_time: datetime,
    critical: Sequence[str] = domain.CRITICAL_COLUMNS,
) -> tuple[str, dict]:
    """Run the transform on the CSV files of the newest snapshot folder under
    ``raw_root``, chosen from the storage's own file listing."""
    folder = listing_ops.latest_snapshot(files.file_listing(spark, raw_root), files.qualified(spark, raw_root))
    log.info("transforming the files in %s", folder)
    return run_transform(csv_source.scan_policy_csv(spark, f"{folder}/*.csv"), processed_root, run_time, critical=critical)


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transform of the latest snapshot into a fresh processed folder under
    the shared work folder; returns the rows read back from what was written."""
    root = new_run_dir(spark, "processed")
    folder, _ = transform_latest_snapshot(spark, data_dir, root)
    return spark.read.parquet(folder)


def parquet_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest snapshot's enriched rows as a processed Parquet folder
    (replacing any folder of the same name) and read them back."""
    run = DailyRun(spark, data_dir)
    root = new_run_dir(spark, "processed")
    folder = snapshots.snapshot_folder(root, run.run_time())
    snapshots.write_snapshot(run.processed(), folder)
    return spark.read.parquet(folder)


def latest_snapshot_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw snapshot folder the transform reads, with its newest data file;
    fails if the listing has no candidate."""
    run = DailyRun(spark, data_dir)
    run.snapshot  # raises FileNotFoundError when there is no candidate
    return listing_ops.latest_candidate(run.listing, run.raw_root)


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, valid, dropped and written for the latest snapshot."""
    return validate.validation_counts(DailyRun(spark, data_dir).snapshot_rows())


def validation_counts_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, valid and dropped for every snapshot folder."""
    rows = DailyRun(spark, data_dir).policy_rows
    return validate.validation_counts_by(rows, folder_of("source_file").alias("snapshot"))


def validate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed rows passing validation, unchanged. They are staged, so that the
    rows in, valid and dropped are counted for the log in the same pass."""
    valid, seen, _ = validate.observe_validation(DailyRun(spark, data_dir).policy_rows, "validate_policies")
    staged = stage(valid, "valid-policies")
    validate.log_validation_counts(seen.get, "validate_policies")
    return staged


def drop_null_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed rows with every critical field present (NaN counts as missing)."""
    return validate.drop_null_critical(DailyRun(spark, data_dir).policy_rows)


def filter_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed rows with age, BMI and premium in range."""
    return validate.filter_valid_ranges(DailyRun(spark, data_dir).policy_rows)


def invalid_row_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list: every row validation drops with the first rule it breaks."""
    return validate.invalid_row_reasons(DailyRun(spark, data_dir).policy_rows)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed rows with sex, smoker and region trimmed and lower-cased."""
    return enrich.normalize_text(DailyRun(spark, data_dir).policy_rows)


def bmi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row's BMI class."""
    rows = DailyRun(spark, data_dir).policy_rows
    return rows.select(*domain.ROW_KEY, "bmi", bmi_category_expr("bmi").alias("bmi_category"))


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row's age group."""
    rows = DailyRun(spark, data_dir).policy_rows
    return rows.select(*domain.ROW_KEY, "age", age_group_expr("age").alias("age_group"))


def charges_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row's premium tier."""
    rows = DailyRun(spark, data_dir).policy_rows
    return rows.select(*domain.ROW_KEY, "charges", charges_bucket_expr("charges").alias("charges_bucket"))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row's underwriting risk score."""
    rows = DailyRun(spark, data_dir).policy_rows
    return rows.select(*domain.ROW_KEY, risk_score_expr("bmi", "smoker", "age").alias("risk_score"))


def lineage_columns(spark: SparkSession, data_dir: str, run_time: datetime = domain.DEFAULT_RUN_TIME) -> DataFrame:
    """Every landed row stamped with the run time as text and the version."""
    return enrich.with_lineage(DailyRun(spark, data_dir).policy_rows, run_time).select(
        *domain.ROW_KEY, "ingestion_timestamp", "pipeline_version"
    )


def enrich_policies(spark: SparkSession, data_dir: str, run_time: datetime = domain.DEFAULT_RUN_TIME) -> DataFrame:
    """All valid landed rows, enriched as of the run time."""
    return processed_rows(DailyRun(spark, data_dir).policy_rows, run_time)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner uploads parsed leniently with the fixed seven-field schema."""
    return csv_source.parse_policy_lines(DailyRun(spark, data_dir).raw_lines)


# DuckDB oracles over the landing tables (views policy_rows, raw_lines,
# landed_files), each stating what the query above of the same name returns.

_PROCESSED_COLUMNS_SQL = (
    "source_file, line_no, age, sex, bmi, children, smoker, region, charges, bmi_category, "
    "age_group, risk_score, charges_bucket, ingestion_timestamp, pipeline_version"
)

# Validated, enriched rows of the latest snapshot.
TRANSFORM_JOB_SQL = (
    "WITH " + sql.LATEST_SNAPSHOT + "," + sql.processed_cte("processed", "run")
    + f"\nSELECT {_PROCESSED_COLUMNS_SQL} FROM processed"
)

# The newest candidate data file and its folder.
LATEST_SNAPSHOT_SELECT_SQL = f"""
SELECT {sql.folder('path')} AS snapshot, path AS file_path, modified_at
FROM landed_files
WHERE path LIKE 's3a://landing-raw/%'
  AND regexp_extract(path, '[^/]*$') LIKE '%.csv'
  AND regexp_extract(path, '[^/]*$') NOT LIKE '.%'
  AND size_bytes > 0
ORDER BY modified_at DESC, path DESC
LIMIT 1
"""

# Rows read, valid, dropped and written for the latest snapshot.
VALIDATION_COUNTS_SQL = (
    "WITH " + sql.LATEST_SNAPSHOT + f"""
SELECT COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE {sql.VALID}) AS rows_valid,
       COUNT(*) - COUNT(*) FILTER (WHERE {sql.VALID}) AS rows_dropped,
       COUNT(*) FILTER (WHERE {sql.VALID}) AS rows_written
FROM policy_rows, latest
WHERE {sql.folder('source_file')} = latest.snapshot
"""
)

# Rows read, valid and dropped per snapshot folder.
VALIDATION_COUNTS_BY_SNAPSHOT_SQL = f"""
SELECT {sql.folder('source_file')} AS snapshot, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE {sql.VALID}) AS rows_valid,
       COUNT(*) - COUNT(*) FILTER (WHERE {sql.VALID}) AS rows_dropped
FROM policy_rows GROUP BY 1
"""

_POLICY_COLUMNS_SQL = "source_file, line_no, age, sex, bmi, children, smoker, region, charges"

# Every landed row passing validation.
VALIDATE_POLICIES_SQL = f"SELECT {_POLICY_COLUMNS_SQL} FROM policy_rows WHERE {sql.VALID}"

# Rows with every critical field present (NaN counts as missing).
DROP_NULL_CRITICAL_SQL = f"""
SELECT {_POLICY_COLUMNS_SQL} FROM policy_rows
WHERE age IS NOT NULL AND bmi IS NOT NULL AND charges IS NOT NULL AND smoker IS NOT NULL
  AND region IS NOT NULL AND NOT isnan(bmi) AND NOT isnan(charges)
"""

# Rows with age, BMI and premium in range.
FILTER_VALID_RANGES_SQL = f"""
SELECT {_POLICY_COLUMNS_SQL} FROM policy_rows
WHERE age > 0 AND age <= 120 AND bmi > 0 AND charges > 0 AND NOT isnan(bmi) AND NOT isnan(charges)
"""

# The first validation rule each dropped row breaks.
INVALID_ROW_REASONS_SQL = """
SELECT * FROM (
  SELECT source_file, line_no,
    CASE WHEN age IS NULL THEN 'null_age'
         WHEN bmi IS NULL THEN 'null_bmi'
         WHEN charges IS NULL THEN 'null_charges'
         WHEN smoker IS NULL THEN 'null_smoker'
         WHEN region IS NULL THEN 'null_region'
         WHEN isnan(bmi) THEN 'nan_bmi'
         WHEN isnan(charges) THEN 'nan_charges'
         WHEN age <= 0 OR age > 120 THEN 'age_out_of_range'
         WHEN bmi <= 0 THEN 'bmi_not_positive'
         WHEN charges <= 0 THEN 'charges_not_positive'
    END AS reason
  FROM policy_rows
) WHERE reason IS NOT NULL
"""

# Text columns trimmed of ASCII spaces and lower-cased.
NORMALIZE_TEXT_SQL = f"""
SELECT source_file, line_no, age, {sql.norm('sex')} AS sex, bmi, children,
       {sql.norm('smoker')} AS smoker, {sql.norm('region')} AS region, charges
FROM policy_rows
"""

BMI_CATEGORY_SQL = f"SELECT source_file, line_no, bmi, {sql.BMI_CATEGORY} AS bmi_category FROM policy_rows"
AGE_GROUP_SQL = f"SELECT source_file, line_no, age, {sql.AGE_GROUP} AS age_group FROM policy_rows"
CHARGES_BUCKET_SQL = f"SELECT source_file, line_no, charges, {sql.CHARGES_BUCKET} AS charges_bucket FROM policy_rows"
RISK_SCORE_SQL = f"SELECT source_file, line_no, {sql.RISK} AS risk_score FROM policy_rows"

# Every landed row with the default run time as text and the version.
LINEAGE_COLUMNS_SQL = f"""
SELECT source_file, line_no, '{domain.DEFAULT_RUN_TIME}' AS ingestion_timestamp, '1.0.0' AS pipeline_version
FROM policy_rows
"""

# Every valid landed row enriched as of the default run time.
ENRICH_POLICIES_SQL = f"""
SELECT source_file, line_no, age, {sql.norm('sex')} AS sex, bmi, children,
       {sql.norm('smoker')} AS smoker, {sql.norm('region')} AS region, charges,
       {sql.BMI_CATEGORY} AS bmi_category, {sql.AGE_GROUP} AS age_group, {sql.RISK} AS risk_score,
       {sql.CHARGES_BUCKET} AS charges_bucket, '{domain.DEFAULT_RUN_TIME}' AS ingestion_timestamp,
       '1.0.0' AS pipeline_version
FROM policy_rows
WHERE {sql.VALID}
"""

PARQUET_SNAPSHOT_WRITE_SQL = TRANSFORM_JOB_SQL


def upload_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner upload file: data rows parsed, rows passing validation and
    rows dropped, to show which partners send unusable rows."""
    typed = csv_source.parse_policy_lines(DailyRun(spark, data_dir).raw_lines)
    return validate.validation_counts_by(typed, "source_file")


def latest_complete_snapshot_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest raw snapshot folder that has its completion marker, with its
    newest data file; fails if there is none."""
    found = listing_ops.latest_complete_candidate(DailyRun(spark, data_dir).listing)
    if found.isEmpty():
        raise FileNotFoundError(f"no finished snapshot under {domain.RAW_ROOT}")
    return found


# The newest data file among folders with a completion marker.
LATEST_COMPLETE_SNAPSHOT_SELECT_SQL = LATEST_SNAPSHOT_SELECT_SQL.replace(
    "ORDER BY",
    f"""  AND {sql.folder('path')} IN (
    SELECT {sql.folder('path')} FROM landed_files WHERE regexp_extract(path, '[^/]*$') = '_SUCCESS')
ORDER BY""",
)
