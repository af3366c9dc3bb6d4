"""The daily ingest: land the newest partner upload as a new raw snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from policyflow import domain
from policyflow.plans.daily import DailyRun
from policyflow.session import new_run_dir
from policyflow.sources import landing
from policyflow.sources import listing as listing_ops


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    store_root: str | None = None,
) -> tuple[DataFrame, dict]:
    """Copy the newest upload folder into ``insurance_<run time>`` under the raw
    root. The run time defaults to the next daily landing after the latest raw
    snapshot. ``store_root`` places the object store under another folder."""
    run = DailyRun(spark, data_dir)
    upload = listing_ops.newest_stamped_folder(run.listing, domain.INBOX_ROOT, domain.UPLOAD_FOLDER_PREFIX)
    run_time = run_time or run.stamp() + domain.LANDING_INTERVAL
    return landing.land_upload(run.raw_lines, upload, domain.RAW_ROOT, run_time, store_root)


def ingest_land_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the newest partner upload as the next raw snapshot, into an object
    store placed in a fresh folder under the shared work folder."""
    copied, _ = run_ingest(spark, data_dir, store_root=new_run_dir(spark, "store"))
    return copied


# DuckDB oracle: every line of the newest upload folder (greatest valid name
# stamp), under the next daily raw snapshot's folder, keeping file names.
INGEST_LAND_JOB_SQL = """
WITH latest AS (
  SELECT try_strptime(regexp_extract(max(regexp_replace(path, '/[^/]*$', '')), 'insurance_([0-9]{8}_[0-9]{6})$', 1),
                  '%Y%m%d_%H%M%S') AS stamp
  FROM landed_files
  WHERE path = (
    SELECT path FROM landed_files
    WHERE path LIKE 's3a://landing-raw/%' AND regexp_extract(path, '[^/]*$') LIKE '%.csv'
      AND regexp_extract(path, '[^/]*$') NOT LIKE '.%' AND size_bytes > 0
    ORDER BY modified_at DESC, path DESC LIMIT 1)
),
upload AS (
  SELECT max(f) AS folder FROM (
    SELECT DISTINCT regexp_replace(path, '/[^/]*$', '') AS f FROM landed_files
    WHERE path LIKE 's3a://landing-inbox/%'
  ) WHERE regexp_matches(f, '^s3a://landing-inbox/upload_[0-9]{8}_[0-9]{6}$')
      AND try_strptime(substr(f, 28), '%Y%m%d_%H%M%S') IS NOT NULL
)
SELECT 's3a://landing-raw/insurance_' || strftime(latest.stamp + INTERVAL 1 DAY, '%Y%m%d_%H%M%S') || '/'
       || regexp_extract(source_file, '[^/]*$') AS target_file, line_no, line
FROM raw_lines, upload, latest
WHERE regexp_replace(source_file, '/[^/]*$', '') = upload.folder
"""
