"""One daily run on files alone: from a partner's upload to the warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions.paths import folder_of
from policyflow.operators.keys import lookup
from policyflow.plans.load import run_load
from policyflow.plans.transform import transform_landed_files
from policyflow.session import new_run_dir
from policyflow.sources import landing, tables
from policyflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunTimes:
    """When the steps of a run take place (UTC)."""

    landing: datetime
    transform: datetime
    load: datetime


# The times of a run that is given none.
DEFAULT_TIMES = RunTimes(datetime(2026, 3, 12, 6), datetime(2026, 3, 12, 6, 25), datetime(2026, 3, 12, 6, 50))


def newest_upload(lines: DataFrame) -> str:
    """The upload folder with the greatest name."""
    newest = lines.select(folder_of("source_file").alias("folder")).distinct().agg(F.max("folder")).first()[0]
    if newest is None:
        raise FileNotFoundError("there is no upload to land")
    return newest


def run_day(lines: DataFrame, times: RunTimes, store_root: str, processed_root: str, warehouse_root: str) -> DataFrame:
    """Land the newest upload, transform the landed files and load them.

    Returns the failed checks: if there are any, the warehouse stays as it was.
    Rows without a sex or number of children are dropped, as the warehouse
    accepts no nulls.
    """
    spark = lines.sparkSession
    landing.land_upload(lines, newest_upload(lines), domain.RAW_ROOT, times.landing, store_root)
    raw_root = landing.storage_path(domain.RAW_ROOT, store_root)
    transform_landed_files(spark, raw_root, processed_root, times.transform, domain.LOADABLE_COLUMNS)
    failures, _ = run_load(spark, processed_root, warehouse_root, times.load)
    return failures


def described_facts(warehouse: Warehouse) -> DataFrame:
    """Every fact with the columns of its customer and region."""
    customers, regions = warehouse.read("dim_customers"), warehouse.read("dim_regions")
    facts = warehouse.read("fact_claims")
    for dim in (customers, regions):
        key, *values = dim.columns
        facts = lookup(facts, dim, [(key, key)], values, null_safe=False, salt_cols=["claim_id"])
    return facts.select("claim_id", *customers.columns, *regions.columns, *facts.columns[3:8])


def daily_run(spark: SparkSession, data_dir: str, times: RunTimes = DEFAULT_TIMES) -> DataFrame:
    """A daily run into new folders of the shared work folder; returns the loaded
    facts with their customers and regions."""
    base = new_run_dir(spark, "day")
    failed = run_day(tables.raw_lines(spark, data_dir), times, f"{base}/store", f"{base}/processed", f"{base}/warehouse")
    if not failed.isEmpty():
        raise ValueError(f"the load was refused: {failed.collect()}")
    return described_facts(Warehouse(spark, f"{base}/warehouse"))
