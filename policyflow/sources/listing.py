"""Queries over the object store listing (``landed_files``: path, size_bytes, modified_at).

The listing may page twice over the same entry, so each path counts once.
Choosing a snapshot is a query over the listing rather than a driver-side loop
over objects; only the chosen folder name reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions.paths import (
    file_name_of,
    folder_name_of,
    folder_of,
    folder_stamp_time,
    stamp_after,
    valid_stamp,
)


def distinct_entries(listing: DataFrame) -> DataFrame:
    """One row per path; repeated listing entries are identical copies."""
    return listing.dropDuplicates(["path"])


def is_data_file(path: Column, size: Column) -> Column:
    """A non-empty CSV object whose name is not hidden (markers and checksums excluded)."""
    name = file_name_of(path)
    return name.endswith(".csv") & ~name.startswith(".") & (size > 0)


def snapshot_candidates(listing: DataFrame, root: str = domain.RAW_ROOT) -> DataFrame:
    """Data files under ``root`` that can hold a snapshot's rows."""
    prefix = root.rstrip("/") + "/"
    return listing.where(F.col("path").startswith(prefix) & is_data_file(F.col("path"), F.col("size_bytes")))


def latest_candidate(listing: DataFrame, root: str = domain.RAW_ROOT) -> DataFrame:
    """The newest data file under ``root`` (ties to the greater path), as one row.

    Columns: snapshot (its folder), file_path, modified_at. A distributed top-1;
    the listing is never collected.
    """
    return (
        snapshot_candidates(listing, root)
        .orderBy(F.col("modified_at").desc(), F.col("path").desc())
        .limit(1)
        .select(
            folder_of("path").alias("snapshot"),
            F.col("path").alias("file_path"),
            F.col("modified_at"),
        )
    )


def latest_complete_candidate(listing: DataFrame, root: str = domain.RAW_ROOT) -> DataFrame:
    """Like :func:`latest_candidate`, among folders holding a ``_SUCCESS``
    marker only, so a run never reads a snapshot that is still being written."""
    finished = listing.where(file_name_of("path") == domain.SUCCESS_MARKER).select(
        folder_of("path").alias("_folder")
    ).distinct()
    candidates = snapshot_candidates(listing, root).withColumn("_folder", folder_of("path"))
    complete = candidates.join(finished, "_folder", "left_semi").drop("_folder")
    return (
        complete.orderBy(F.col("modified_at").desc(), F.col("path").desc())
        .limit(1)
        .select(folder_of("path").alias("snapshot"), F.col("path").alias("file_path"), F.col("modified_at"))
    )


def latest_snapshot(listing: DataFrame, root: str = domain.RAW_ROOT, complete_only: bool = False) -> str:
    """Folder of the newest data file under ``root`` (with ``complete_only``, in
    a folder that has its completion marker); raises if there is none."""
    chosen = latest_complete_candidate(listing, root) if complete_only else latest_candidate(listing, root)
    row = chosen.head()
    if row is None:
        raise FileNotFoundError(f"no non-empty .csv data file under {root}")
    return row["snapshot"]


def snapshot_file_summary(
    listing: DataFrame,
    root: str = domain.RAW_ROOT,
    folder_prefix: str = domain.RAW_FOLDER_PREFIX,
) -> DataFrame:
    """Per snapshot folder directly under ``root``: data files, bytes, empty and late
    files, last modification and whether the completion marker exists."""
    prefix = root.rstrip("/") + "/"
    entries = distinct_entries(listing).select(
        "path",
        "size_bytes",
        "modified_at",
        folder_of("path").alias("snapshot"),
        file_name_of("path").alias("name"),
    )
    in_root = entries.where(
        F.col("snapshot").startswith(prefix)
        & ~F.substring(F.col("snapshot"), len(prefix) + 1, 1 << 30).contains("/")
        & folder_name_of("path").startswith(folder_prefix)
    ).withColumn(
        "snapshot_time", folder_stamp_time(stamp_after(F.substring_index("snapshot", "/", -1), folder_prefix))
    )
    data = is_data_file(F.col("path"), F.col("size_bytes"))
    late = data & (F.col("modified_at") > F.col("snapshot_time") + F.expr(
        f"INTERVAL {int(domain.LATE_FILE_AFTER.total_seconds())} SECONDS"
    ))
    return in_root.groupBy("snapshot", "snapshot_time").agg(
        F.count_if(data).alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.count_if(F.col("name").endswith(".csv") & (F.col("size_bytes") == 0)).alias("empty_files"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_files"),
        F.max(F.when(data, F.col("modified_at"))).alias("last_modified"),
        F.bool_or(F.col("name") == domain.SUCCESS_MARKER).alias("has_marker"),
    )


def folder_stamp_formats(
    listing: DataFrame,
    prefixes: tuple[str, ...] = (domain.RAW_FOLDER_PREFIX, domain.UPLOAD_FOLDER_PREFIX),
) -> DataFrame:
    """Each distinct folder whose name starts with one of ``prefixes``, its name
    stamp and whether the stamp is a valid yyyyMMdd_HHmmss time."""
    folders = listing.select(folder_of("path").alias("folder")).distinct()
    name = F.substring_index("folder", "/", -1)
    stamp = None
    for p in prefixes:
        s = stamp_after(name, p)
        stamp = s if stamp is None else F.coalesce(stamp, s)
    return (
        folders.withColumn("stamp", stamp)
        .where(F.col("stamp").isNotNull())
        .select("folder", "stamp", valid_stamp("stamp").alias("valid"))
    )


def newest_stamped_folder(listing: DataFrame, root: str, folder_prefix: str) -> str:
    """The folder directly under ``root`` whose valid name stamp is greatest."""
    prefix = root.rstrip("/") + "/"
    folders = (
        listing.select(folder_of("path").alias("folder"))
        .where(F.col("folder").startswith(prefix))
        .distinct()
        .withColumn("stamp", stamp_after(F.substring_index("folder", "/", -1), folder_prefix))
        .where(
            valid_stamp("stamp")
            & ~F.substring(F.col("folder"), len(prefix) + 1, 1 << 30).contains("/")
        )
    )
    row = folders.orderBy(F.col("stamp").desc()).select("folder").head()
    if row is None:
        raise FileNotFoundError(f"no {folder_prefix}<yyyyMMdd_HHmmss> folder under {root}")
    return row["folder"]


def late_snapshot_files(
    listing: DataFrame,
    root: str = domain.RAW_ROOT,
    folder_prefix: str = domain.RAW_FOLDER_PREFIX,
) -> DataFrame:
    """Data files of snapshot folders directly under ``root`` that were modified
    more than :data:`~policyflow.domain.LATE_FILE_AFTER` after their folder's
    name stamp, with the delay in whole minutes."""
    prefix = root.rstrip("/") + "/"
    entries = distinct_entries(listing).select(
        "path", "size_bytes", "modified_at", folder_of("path").alias("snapshot")
    )
    stamped = entries.where(
        F.col("snapshot").startswith(prefix)
        & ~F.substring(F.col("snapshot"), len(prefix) + 1, 1 << 30).contains("/")
        & is_data_file(F.col("path"), F.col("size_bytes"))
    ).withColumn(
        "snapshot_time", folder_stamp_time(stamp_after(F.substring_index("snapshot", "/", -1), folder_prefix))
    )
    late_after = int(domain.LATE_FILE_AFTER.total_seconds())
    delay = F.unix_timestamp("modified_at") - F.unix_timestamp("snapshot_time")
    return stamped.where(F.col("snapshot_time").isNotNull() & (delay > late_after)).select(
        "snapshot",
        F.col("path").alias("file_path"),
        "snapshot_time",
        "modified_at",
        F.floor(delay / 60).cast("bigint").alias("delay_minutes"),
    )
