"""Warehouse tables under one root, replaced together or not at all.

Each load writes its tables to a folder of its own. A small manifest then names
the folder of every table, and readers follow the newest manifest. So a load
becomes visible in one step, and one that fails before leaves the earlier
tables as they were. Earlier loads stay on disk for readers that are still
using them; the storage's own retention rules may remove them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow import domain
from policyflow.sources import files


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, T.StructType] = domain.WAREHOUSE_SCHEMAS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        self.manifests = f"{self.root}/manifests"

    def _manifest_names(self) -> list[str]:
        return sorted(name for name in files.names_in(self.spark, self.manifests) if name.endswith(".json"))

    def tables(self) -> dict[str, str]:
        """The folder below the root that holds each table now."""
        names = self._manifest_names()
        return json.loads(files.read_text(self.spark, f"{self.manifests}/{names[-1]}")) if names else {}

    def exists(self, name: str) -> bool:
        return name in self.tables()

    def new_load(self) -> str:
        """A folder below the root for the tables of one load."""
        return f"loads/{uuid.uuid4().hex}"

    def publish(self, folders: Mapping[str, str]) -> None:
        """Let readers find the named tables in these folders from now on."""
        names = self._manifest_names()
        number = int(names[-1].split(".")[0]) + 1 if names else 1
        draft = f"{self.manifests}/draft-{uuid.uuid4().hex}"
        files.write_text(self.spark, draft, json.dumps({**self.tables(), **folders}))
        files.move(self.spark, draft, f"{self.manifests}/{number:010d}.json")

    def create_missing(self) -> list[str]:
        """Create every missing table, empty, with its declared schema."""
        present = self.tables()
        missing = {name: schema for name, schema in self.schemas.items() if name not in present}
        if missing:
            self.overwrite_all({name: self.spark.createDataFrame([], schema) for name, schema in missing.items()})
        return list(missing)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.root}/{self.tables()[name]}")

    def bind(self, name: str, df: DataFrame) -> DataFrame:
        """``df``'s columns in the table's order and types, matched by name."""
        schema = self.schemas[name]
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"{name}: frame lacks columns {missing}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df`` (columns bound by name)."""
        self.overwrite_all({name: df})

    def overwrite_all(self, frames: Mapping[str, DataFrame]) -> None:
        """Replace several tables in one step, once all of them are written."""
        load = self.new_load()
        bound = {name: self.bind(name, df) for name, df in frames.items()}
        for name, df in bound.items():
            df.write.parquet(f"{self.root}/{load}/{name}")
        self.publish({name: f"{load}/{name}" for name in frames})
