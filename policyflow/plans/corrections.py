"""Facts that arrive after the daily load: added to the stored ones, and the
day's report restated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions import normalized
from policyflow.functions.paths import folder_name_of, folder_of, folder_stamp_time, stamp_after
from policyflow.operators.reports import premium_summary
from policyflow.operators.validate import validate_policies
from policyflow.plans.daily import DailyRun
from policyflow.session import new_run_dir, stage
from policyflow.sources.fact_files import FactFiles
from policyflow.sources.warehouse import Warehouse

# When the daily load runs, counted from the time in the snapshot's name.
LOAD_AFTER = timedelta(minutes=1)


def late_files(listing: DataFrame, load_after: timedelta = LOAD_AFTER) -> DataFrame:
    """(source_file) of snapshot files that were modified after their day's load.
    Files in folders without a valid time aren't late."""
    snapshot_time = folder_stamp_time(stamp_after(folder_name_of("path"), domain.RAW_FOLDER_PREFIX))
    loaded = snapshot_time + F.expr(f"INTERVAL {int(load_after.total_seconds())} SECONDS")
    return listing.where(F.col("modified_at") > loaded).select(F.col("path").alias("source_file")).distinct()


def premium_facts(rows: DataFrame) -> DataFrame:
    """The valid policy rows with their snapshot and normalised region."""
    return validate_policies(rows).select(
        folder_of("source_file").alias("snapshot"), "source_file", "line_no", normalized("region").alias("region_name"), "charges"
    )


def correct_late_files(stored: FactFiles, facts: DataFrame, late: DataFrame) -> DataFrame:
    """Load the facts of files that were there in time, then add the late ones.

    Returns each region's report by snapshot, as first loaded and as restated. Files
    that are stored already are not added again.
    """
    stored.add_once(facts.join(late, "source_file", "left_anti"))
    first = stage(premium_summary(stored.read(), "snapshot", "region_name"), "first-report").alias("f")
    stored.add_once(facts.join(late, "source_file", "left_semi"))
    now = premium_summary(stored.read(), "snapshot", "region_name").alias("n")
    first_count = F.coalesce("f.policy_count", F.lit(0))
    return now.join(first, F.expr("n.snapshot <=> f.snapshot AND n.region_name <=> f.region_name"), "left").select(
        "n.snapshot",
        "n.region_name",
        first_count.alias("first_count"),
        F.col("f.avg_charges").alias("first_avg_charges"),
        (F.col("n.policy_count") - first_count).alias("late_count"),
        "n.policy_count",
        "n.avg_charges",
    )


def late_file_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's premium report by region, restated once its late files are in."""
    run = DailyRun(spark, data_dir)
    facts = premium_facts(run.policy_rows)
    stored = FactFiles(Warehouse(spark, new_run_dir(spark, "corrections"), {}), "premium_facts", facts.schema)
    return correct_late_files(stored, facts, late_files(run.listing))
