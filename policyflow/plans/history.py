"""Tables that keep all days: the book's history, known customers, all facts.

The stored tables take any number of snapshots at a time, and taking one again
changes nothing but its own facts. Ids, once given, stay.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow import domain
from policyflow.functions.paths import file_name_of, folder_of
from policyflow.operators import dimensions, keys, validate
from policyflow.operators.enrich import enrich_policies, normalize_text, with_age_group, with_bmi_category, with_lineage
from policyflow.operators.profiles import MAX_BROADCAST_SNAPSHOTS, record_copies
from policyflow.plans import sql_parts as sql
from policyflow.plans.daily import DailyRun, processed_rows
from policyflow.session import new_run_dir, stage, write_folders
from policyflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CUSTOMER_HISTORY_SCHEMA = T.StructType(
    [f for f in domain.DIM_CUSTOMERS_SCHEMA.fields if f.name != "ingestion_ts"]
    + [T.StructField("first_snapshot", T.StringType()), T.StructField("last_snapshot", T.StringType())]
)
FACT_COLUMNS = [
    "snapshot", "source_file", "line_no", "customer_id", "region_id",
    "charges", "charges_bucket", "risk_score", "pipeline_version",
]


def small(df: DataFrame) -> DataFrame:
    """A table of one row per snapshot, for joins without shuffling the other side."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_SNAPSHOTS else df


def periods(rows: DataFrame) -> DataFrame:
    """Longest runs of successive snapshots in which a record has the same copies."""
    folders = rows.select(folder_of("source_file").alias("snapshot")).distinct()
    # One row per snapshot.
    numbered = stage(folders.withColumn("day", F.row_number().over(Window.orderBy("snapshot"))), "snapshots")
    copies = record_copies(rows.withColumn("snapshot", folder_of("source_file")), "snapshot")
    # A record has at most one row per snapshot here, however many copies it has.
    run = Window.partitionBy(*domain.VALUE_COLUMNS, "copies").orderBy("day")
    dated = copies.join(small(numbered), "snapshot").withColumn("run", F.col("day") - F.row_number().over(run))
    found = dated.groupBy(*domain.VALUE_COLUMNS, "copies", "run").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    for end in ("first", "last"):
        found = found.join(small(numbered.select(F.col("day").alias(end), F.col("snapshot").alias(f"{end}_snapshot"))), end)
    return found.select(*domain.VALUE_COLUMNS, "copies", "first_snapshot", "last_snapshot")


def book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily full copies of the book as periods of validity: the periods that
    cover a snapshot, each taken ``copies`` times, are exactly its rows."""
    return periods(DailyRun(spark, data_dir).policy_rows)


def merge_customer_history(known: DataFrame, processed: DataFrame) -> DataFrame:
    """``known`` customers and those of ``processed``, with the first and last
    snapshot of each. New ones get the next ids, snapshot by snapshot in order of
    their first rows."""
    positioned, _ = keys.with_positions(processed.withColumn("snapshot", folder_of("source_file")))
    daily = positioned.groupBy(*domain.PROFILE_COLUMNS, "snapshot").agg(F.min("_pos").alias("_pos"))
    seen = daily.groupBy(*domain.PROFILE_COLUMNS).agg(
        F.min(F.struct("snapshot", "_pos")).alias("_start"), F.max("snapshot").alias("last")
    )
    seen = seen.select("*", F.col("_start._pos").alias("_pos"), F.col("_start.snapshot").alias("first")).drop("_start")
    match = " AND ".join(f"k.{c} <=> s.{c}" for c in domain.PROFILE_KEYS)
    merged = stage(
        known.alias("k").join(seen.alias("s"), F.expr(match), "full").select(
            "customer_id",
            # A profile's labels stay as they were first stored.
            *[F.when(F.col("customer_id").isNull(), F.col(f"s.{c}")).otherwise(F.col(f"k.{c}")).alias(c) for c in domain.PROFILE_COLUMNS],
            F.least("first_snapshot", "first").alias("first_snapshot"),
            F.greatest("last_snapshot", "last").alias("last_snapshot"),
            "_pos",
        ),
        "customers",
    )
    start = merged.agg(F.coalesce(F.max("customer_id"), F.lit(0))).first()[0] + 1
    new = merged.where("customer_id is null").drop("customer_id")
    numbered = keys.with_gapless_ids(new, "first_snapshot", "_pos", "customer_id", start=start)
    columns = CUSTOMER_HISTORY_SCHEMA.fieldNames()
    return merged.where("customer_id is not null").select(*columns).unionByName(numbered.select(*columns))


def update_customer_history(warehouse: Warehouse, processed: DataFrame) -> None:
    """Take more snapshots into the stored customer history."""
    warehouse.create_missing()
    warehouse.overwrite("customer_history", merge_customer_history(warehouse.read("customer_history"), processed))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer profile with the first and last snapshot that holds it."""
    warehouse = Warehouse(spark, new_run_dir(spark, "history"), {"customer_history": CUSTOMER_HISTORY_SCHEMA})
    update_customer_history(warehouse, processed_rows(DailyRun(spark, data_dir).policy_rows, domain.DEFAULT_RUN_TIME))
    return warehouse.read("customer_history")


def load_snapshots(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Load raw rows of one or more snapshots into a warehouse that keeps all days.

    New customers and regions are added to the dimensions first, then the facts of
    these snapshots replace their earlier ones. Returns all facts.
    """
    spark, root = warehouse.spark, warehouse.root
    rows = rows.withColumn("snapshot", folder_of("source_file"))
    # Rows the warehouse can't hold count as dropped.
    for day in validate.validation_counts_by(rows, "snapshot", critical=domain.LOADABLE_COLUMNS).collect():
        log.info("%s: %d read, %d valid, %d dropped", day["snapshot"], day["rows_read"], day["rows_valid"], day["rows_dropped"])
    loadable = normalize_text(validate.validate_policies(rows, domain.LOADABLE_COLUMNS))

    # Both dimensions come from the first rows of each profile in each region.
    positioned, _ = keys.with_positions(loadable)
    profiles = positioned.groupBy(*domain.PROFILE_KEYS, "region").agg(F.min("_pos").alias("_pos"), F.count(F.lit(1)).alias("row_count"))
    seen = stage(with_lineage(with_age_group(with_bmi_category(profiles)), domain.DEFAULT_RUN_TIME), "profiles")

    warehouse.create_missing()
    customers = dimensions.merge_customer_dimension(warehouse.read("dim_customers"), seen)
    known = warehouse.read("dim_regions")
    firsts = dimensions.first_seen(seen, ["region"], with_names=False)
    new = firsts.join(known, firsts.region == known.region_name, "left_anti")
    start = known.agg(F.coalesce(F.max("region_id"), F.lit(0))).first()[0] + 1
    added = keys.with_gapless_ids(new, "first_file_rank", "first_line_no", "region_id", start=start)
    regions = known.unionByName(added.select("region_id", F.col("region").alias("region_name")))
    warehouse.overwrite_all({"dim_customers": customers, "dim_regions": regions})

    # Measures are added last, so that the lookups send no more than they need.
    facts = dimensions.attach_region_id(loadable, warehouse.read("dim_regions"))
    weights = seen.groupBy(*domain.PROFILE_KEYS).agg(F.sum("row_count").alias("row_count"))
    facts = dimensions.attach_customer_id(facts, warehouse.read("dim_customers"), weights)
    facts = enrich_policies(facts, domain.DEFAULT_RUN_TIME).withColumn("snapshot", folder_of("source_file")).select(*FACT_COLUMNS)
    stored = f"{root}/facts_by_snapshot"
    write_folders(facts, "snapshot", stored, "overwrite")
    return spark.read.schema(facts.schema).parquet(stored).select(*FACT_COLUMNS)


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every finished snapshot, those with a completion marker, into a new
    warehouse that keeps all days; returns its facts."""
    run = DailyRun(spark, data_dir)
    marked = run.listing.where(file_name_of("path") == domain.SUCCESS_MARKER)
    finished = marked.select(folder_of("path").alias("folder")).distinct()
    rows = run.policy_rows.join(small(finished), folder_of("source_file") == F.col("folder"), "left_semi")
    schemas = {name: domain.WAREHOUSE_SCHEMAS[name] for name in ("dim_customers", "dim_regions")}
    return load_snapshots(Warehouse(spark, new_run_dir(spark, "backfill"), schemas), rows)


# DuckDB statements of the results above.

_RECORD = ", ".join(domain.VALUE_COLUMNS)

BOOK_HISTORY_SQL = f"""
WITH copies AS (
  SELECT {_RECORD}, {sql.folder('source_file')} AS snapshot, COUNT(*) AS copies FROM policy_rows GROUP BY ALL
),
days AS (SELECT snapshot, ROW_NUMBER() OVER (ORDER BY snapshot) AS day FROM (SELECT DISTINCT snapshot FROM copies)),
runs AS (
  SELECT copies.*, day - ROW_NUMBER() OVER (PARTITION BY {_RECORD}, copies ORDER BY day) AS run
  FROM copies JOIN days USING (snapshot)
)
SELECT {_RECORD}, copies, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot
FROM runs GROUP BY {_RECORD}, copies, run
"""

CUSTOMER_HISTORY_SQL = f"""
WITH processed AS (
  SELECT source_file, line_no, age, {sql.norm('sex')} AS sex, bmi, {sql.norm('smoker')} AS smoker, children,
         {sql.AGE_GROUP} AS age_group, {sql.BMI_CATEGORY} AS bmi_category, {sql.folder('source_file')} AS snapshot
  FROM policy_rows WHERE {sql.VALID}
),
profiles AS (
  SELECT age, age_group, sex, bmi, bmi_category, smoker, children, min((snapshot, source_file, line_no)) AS first_row,
         min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot
  FROM processed GROUP BY ALL
)
SELECT ROW_NUMBER() OVER (ORDER BY first_row) AS customer_id, * EXCLUDE (first_row) FROM profiles
"""

WAREHOUSE_BACKFILL_SQL = f"""
WITH finished AS (
  SELECT DISTINCT {sql.folder('path')} AS snapshot FROM landed_files WHERE regexp_extract(path, '[^/]*$') = '_SUCCESS'
),
processed AS (
  SELECT snapshot, source_file, line_no, age, {sql.norm('sex')} AS sex, bmi, {sql.norm('smoker')} AS smoker, children,
         {sql.norm('region')} AS region, charges, {sql.CHARGES_BUCKET} AS charges_bucket, {sql.RISK} AS risk_score
  FROM policy_rows JOIN finished ON {sql.folder('source_file')} = snapshot
  WHERE {sql.VALID} AND sex IS NOT NULL AND children IS NOT NULL
),
firsts AS (
  SELECT *, min((source_file, line_no)) OVER (PARTITION BY age, sex, bmi, smoker, children) AS customer,
         min((source_file, line_no)) OVER (PARTITION BY region) AS territory
  FROM processed
)
SELECT snapshot, source_file, line_no, DENSE_RANK() OVER (ORDER BY customer) AS customer_id,
       DENSE_RANK() OVER (ORDER BY territory) AS region_id, charges, charges_bucket, risk_score, '1.0.0' AS pipeline_version
FROM firsts
"""
