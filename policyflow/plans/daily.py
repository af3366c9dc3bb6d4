"""The daily run over a landing catalog folder.

A run works on one raw snapshot: by default the latest one in the object store
listing. Its times follow the daily schedule relative to the snapshot's name
stamp (transform an hour after landing, load half an hour later), so rerunning
or backfilling a day gives the same stamps and the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions.paths import folder_of, stamp_after, valid_stamp
from policyflow.operators.enrich import enrich_policies
from policyflow.operators.validate import validate_policies
from policyflow.sources import listing as listing_ops
from policyflow.sources import tables


def folder_stamp(folder: str, prefix: str = domain.RAW_FOLDER_PREFIX) -> datetime:
    """The UTC time in a folder name such as ``insurance_20260311_060000``."""
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    if not name.startswith(prefix):
        raise ValueError(f"{folder} is not a {prefix}<yyyyMMdd_HHmmss> folder")
    return datetime.strptime(name[len(prefix):], "%Y%m%d_%H%M%S")


def rows_in_folder(rows: DataFrame, folder: str) -> DataFrame:
    """Rows whose source file sits directly in ``folder``.

    The prefix test reaches the Parquet scan as a pushed-down filter.
    """
    prefix = folder.rstrip("/") + "/"
    return rows.where(
        F.col("source_file").startswith(prefix)
        & ~F.col("source_file").substr(len(prefix) + 1, 1 << 30).contains("/")
    )


def processed_rows(snapshot_rows: DataFrame, run_time: datetime) -> DataFrame:
    """Validated and enriched rows of a snapshot, as the transform writes them."""
    return enrich_policies(validate_policies(snapshot_rows), run_time).select(*domain.PROCESSED_COLUMNS)


@dataclass
class DailyRun:
    spark: SparkSession
    data_dir: str
    raw_root: str = domain.RAW_ROOT
    snapshot_override: str | None = field(default=None)
    complete_only: bool = False

    @cached_property
    def listing(self) -> DataFrame:
        return tables.landed_files(self.spark, self.data_dir)

    @cached_property
    def policy_rows(self) -> DataFrame:
        return tables.policy_rows(self.spark, self.data_dir)

    @cached_property
    def raw_lines(self) -> DataFrame:
        return tables.raw_lines(self.spark, self.data_dir)

    @cached_property
    def snapshot(self) -> str:
        return self.snapshot_override or listing_ops.latest_snapshot(
            self.listing, self.raw_root, complete_only=self.complete_only
        )

    @cached_property
    def previous_snapshot(self) -> str:
        """The snapshot folder before :attr:`snapshot` in name-stamp order."""
        prefix = self.raw_root.rstrip("/") + "/"
        folders = (
            listing_ops.snapshot_candidates(self.listing, self.raw_root)
            .select(folder_of("path").alias("folder"))
            .distinct()
            .where(valid_stamp(stamp_after(F.substring_index("folder", "/", -1), domain.RAW_FOLDER_PREFIX)))
            .where(F.col("folder").startswith(prefix) & (F.col("folder") < F.lit(self.snapshot)))
        )
        row = folders.orderBy(F.col("folder").desc()).head()
        if row is None:
            raise FileNotFoundError(f"no snapshot before {self.snapshot}")
        return row["folder"]

    def stamp(self, snapshot: str | None = None) -> datetime:
        return folder_stamp(snapshot or self.snapshot)

    def run_time(self, snapshot: str | None = None) -> datetime:
        return self.stamp(snapshot) + domain.TRANSFORM_DELAY

    def load_time(self, snapshot: str | None = None) -> datetime:
        return self.stamp(snapshot) + domain.LOAD_DELAY

    def snapshot_rows(self, snapshot: str | None = None) -> DataFrame:
        return rows_in_folder(self.policy_rows, snapshot or self.snapshot)

    def processed(self, snapshot: str | None = None) -> DataFrame:
        snapshot = snapshot or self.snapshot
        return processed_rows(self.snapshot_rows(snapshot), self.run_time(snapshot))
