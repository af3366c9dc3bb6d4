"""A fact table kept as a list of files, each with facts of one snapshot.

Small daily loads leave small files, which are slow to read. ``compact``
rewrites them into files of a wanted size and leaves the others alone. The
warehouse's manifest names the list that readers follow, and it changes once
all new files are written: readers see all old files or all new ones, and a
compaction that breaks off changes nothing. Files that are no longer listed stay on disk
for readers still using them; the storage's own retention rules may remove
them.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow.operators.keys import MAX_BROADCAST_FILES
from policyflow.session import stage, write_folders
from policyflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WANTED_BYTES = 128 << 20
# Files that are joined at the same time, at most.
JOBS = 32
LISTED = "path string, size_bytes long, snapshot string"


def rewriting_plan(files: DataFrame, wanted_bytes: int) -> DataFrame:
    """(path, target): which small files, those under half the wanted size, become
    one. Snapshots with a single small file have nothing to gain.

    A snapshot's small files are cut into runs of about the wanted size.
    """
    snapshot = Window.partitionBy("snapshot")
    before = snapshot.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    small = files.where(F.col("size_bytes") * 2 < wanted_bytes).select(
        "path",
        "snapshot",
        F.count(F.lit(1)).over(snapshot).alias("n"),
        F.sum("size_bytes").over(snapshot).alias("total"),
        F.coalesce(F.sum("size_bytes").over(before), F.lit(0)).alias("start"),
    )
    runs = F.greatest(F.round(F.col("total") / wanted_bytes), F.lit(1))
    run = F.floor(F.col("start") * runs / F.col("total"))
    return small.where("n > 1").select("path", F.xxhash64("snapshot", run).alias("target"))


class FactFiles:
    def __init__(self, warehouse: Warehouse, name: str, schema: T.StructType):
        self.warehouse, self.name, self.schema = warehouse, name, schema
        self.spark = warehouse.spark

    def files(self) -> DataFrame:
        """(path, size_bytes, snapshot) of the table's files."""
        if not self.warehouse.exists(self.name):
            return self.spark.createDataFrame([], LISTED)
        return self.spark.read.schema(LISTED).parquet(f"{self.warehouse.root}/{self.warehouse.tables()[self.name]}")

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """The facts of the listed files, by default of all."""
        # Spark's reader takes the names of files from the driver.
        paths = [row.path for row in (self.files() if files is None else files).select("path").collect()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _listed(self, folder: str) -> DataFrame:
        """The files written to ``folder``."""
        written = self.spark.read.parquet(folder)
        return written.groupBy(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size_bytes")).agg(
            F.min("snapshot").alias("snapshot")
        )

    def _publish(self, files: DataFrame) -> None:
        listing = f"{self.warehouse.new_load()}/files"
        files.write.parquet(f"{self.warehouse.root}/{listing}")
        self.warehouse.publish({self.name: listing})

    def add(self, facts: DataFrame) -> None:
        """Append facts as daily loads do: a file for each landed file."""
        folder = f"{self.warehouse.root}/{self.warehouse.new_load()}"
        named = facts.select(*self.schema.fieldNames(), F.xxhash64("source_file").alias("target"))
        write_folders(named.repartition("target"), "target", folder)
        self._publish(self.files().unionByName(self._listed(folder)))

    def add_once(self, facts: DataFrame) -> None:
        """Append the facts of landed files that the table lacks, so that a repeated
        load adds nothing. Facts of other files stay as they are."""
        known = self.read().select("source_file").distinct().alias("k")
        new = stage(facts.alias("f").join(known, F.expr("f.source_file <=> k.source_file"), "left_anti"), "new-facts")
        if not new.isEmpty():
            self.add(new)

    def _join(self, plan: DataFrame) -> DataFrame:
        """Write one file for each target of ``plan`` and list them.

        A task copies the files of a target one after the other, so facts are neither
        sent to other tasks nor sorted.
        """
        folder = f"{self.warehouse.root}/{self.warehouse.new_load()}"

        def copy(row: Row) -> None:
            facts = self.spark.read.schema(self.schema).parquet(*row.paths)
            facts.coalesce(1).write.option("compression", "zstd").parquet(f"{folder}/target={row.target}")

        # Spark's reader takes the names of files from the driver.
        targets = plan.groupBy("target").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
        with ThreadPoolExecutor(JOBS) as jobs:
            list(jobs.map(copy, targets))
        return self._listed(folder)

    def compact(self, wanted_bytes: int = WANTED_BYTES) -> int:
        """Rewrite small files until no snapshot has more than one; returns how many
        files were replaced. Facts compress better together, so the new files can
        turn out small and are then joined once more."""
        files, replaced = self.files(), 0
        while True:
            plan = stage(rewriting_plan(files, wanted_bytes), "rewriting")
            count = plan.count()
            if not count:
                break
            targets = F.broadcast(plan) if count <= MAX_BROADCAST_FILES else plan
            files = stage(files.join(targets, "path", "left_anti").unionByName(self._join(plan)), "files")
            replaced += count
        if replaced:
            self._publish(files)
        log.info("%s: %d files rewritten", self.name, replaced)
        return replaced
