"""The daily load: star schema from the newest processed snapshot, checks, reload.

``run_load`` writes dim_customers, dim_regions and fact_claims once, to a new
folder of the warehouse, runs every constraint check on them, and only if none
fails lets readers switch to all three in one step. Then it returns the
post-load report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.operators import checks, dimensions, facts, keys, reports
from policyflow.operators.stamps import parse_timestamps as parse_stamps
from policyflow.plans import sql_parts as sql
from policyflow.plans.daily import DailyRun
from policyflow.plans.transform import transform_latest_snapshot
from policyflow.session import new_run_dir, stage
from policyflow.sources import files, snapshots
from policyflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class Star:
    dim_customers: DataFrame
    dim_regions: DataFrame
    fact_claims: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers,
            "dim_regions": self.dim_regions,
            "fact_claims": self.fact_claims,
        }


def build_star(processed: DataFrame, load_time: datetime, staging_dir: str | None = None) -> Star:
    """The three warehouse frames from processed rows.

    With ``staging_dir`` the dimensions are written there first and the facts
    are keyed against the staged copies, then staged too. Dimension row counts
    travel with the staged dimensions so the fact lookups can salt hot keys.
    """
    spark = processed.sparkSession
    positioned, _ = keys.with_positions(processed)
    customers = dimensions.customer_profiles(positioned)
    regions = dimensions.region_names(positioned)
    if staging_dir:
        customers.write.mode("overwrite").parquet(f"{staging_dir}/dim_customers")
        regions.write.mode("overwrite").parquet(f"{staging_dir}/dim_regions")
        customers = spark.read.parquet(f"{staging_dir}/dim_customers")
        regions = spark.read.parquet(f"{staging_dir}/dim_regions")
    fact = facts.fact_claims(processed, customers, regions, load_time)
    if staging_dir:
        fact.write.mode("overwrite").parquet(f"{staging_dir}/fact_claims")
        fact = spark.read.parquet(f"{staging_dir}/fact_claims")
    return Star(customers.drop("row_count"), regions.drop("row_count"), fact)


def load_failures(star: Star) -> DataFrame:
    """Every failed constraint check of the three tables."""
    return checks.constraint_failures(star.tables(), domain.UNIQUE_KEYS, domain.FOREIGN_KEYS)


def star_report(star: Star) -> DataFrame:
    """(section, name, value, policy_count): row counts, orphan facts and the
    average premium per region over facts joined to their region."""
    counts = reports.table_row_counts(star.tables()).select(
        F.lit("row_count").alias("section"),
        F.col("table_name").alias("name"),
        F.col("row_count").cast("double").alias("value"),
        F.lit(None).cast("bigint").alias("policy_count"),
    )
    orphans = checks.orphan_fact_count(star.fact_claims, star.dim_customers).select(
        F.lit("orphans").alias("section"),
        F.lit("fact_claims").alias("name"),
        F.col("orphans").cast("double").alias("value"),
        F.lit(None).cast("bigint").alias("policy_count"),
    )
    by_region = reports.region_report_from_tables(star.fact_claims, star.dim_regions).select(
        F.lit("avg_charges").alias("section"),
        F.col("region_name").alias("name"),
        F.col("avg_charges").alias("value"),
        F.col("policy_count").cast("bigint"),
    )
    return counts.unionByName(orphans).unionByName(by_region)


def run_load(
    spark: SparkSession,
    processed_root: str,
    warehouse_root: str,
    load_time: datetime,
) -> tuple[DataFrame, DataFrame | None]:
    """Load the newest processed snapshot into the warehouse.

    Returns (failed checks, report). When a check fails nothing is written and
    the report is None. Running the load twice leaves identical tables.
    """
    warehouse = Warehouse(spark, warehouse_root)
    warehouse.create_missing()
    processed = snapshots.read_latest_snapshot(spark, processed_root)
    load = warehouse.new_load()
    star = build_star(processed, load_time, f"{warehouse.root}/{load}")
    checked = load_failures(star)
    failed = checked.collect()  # at most one row per checked column
    failures = spark.createDataFrame(failed, checked.schema)
    if failed:
        for row in failed:
            log.error("load refused: %s.%s %s violations=%d", row.table_name, row.column_name, row.check, row.violations)
        files.remove(spark, f"{warehouse.root}/{load}")
        return failures, None
    warehouse.publish({name: f"{load}/{name}" for name in star.tables()})
    loaded = Star(warehouse.read("dim_customers"), warehouse.read("dim_regions"), warehouse.read("fact_claims"))
    report = star_report(loaded)
    for row in report.where("section <> 'avg_charges'").collect():  # four rows
        log.info("report %s %s %s", row.section, row.name, row.value)
    return failures, report


def _latest_processed(spark: SparkSession, data_dir: str) -> tuple[DailyRun, DataFrame]:
    run = DailyRun(spark, data_dir)
    return run, run.processed()


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the latest snapshot, then load it into a fresh warehouse under
    the shared work folder. Returns the failed checks (empty when loaded)."""
    run = DailyRun(spark, data_dir)
    processed_root = new_run_dir(spark, "processed")
    transform_latest_snapshot(spark, data_dir, processed_root, snapshot=run.snapshot)
    failures, _ = run_load(spark, processed_root, new_run_dir(spark, "warehouse"), run.load_time())
    return failures


def star_for(spark: SparkSession, data_dir: str) -> Star:
    """The three warehouse tables for the latest snapshot, staged once in the
    shared work folder so that reports over them do not rebuild them."""
    run, processed = _latest_processed(spark, data_dir)
    return build_star(processed, run.load_time(), new_run_dir(spark, "star"))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension of the latest snapshot."""
    _, processed = _latest_processed(spark, data_dir)
    return dimensions.dim_customers(processed)


def dim_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension of the latest snapshot."""
    _, processed = _latest_processed(spark, data_dir)
    return dimensions.dim_regions(processed)


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct profiles of the latest snapshot's processed rows (stamp included) with their first row."""
    _, processed = _latest_processed(spark, data_dir)
    return dimensions.distinct_customers(processed)


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised regions of the latest snapshot with their first row."""
    _, processed = _latest_processed(spark, data_dir)
    return dimensions.distinct_regions(processed)


def fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of the latest snapshot."""
    run, processed = _latest_processed(spark, data_dir)
    return build_star(processed, run.load_time(), new_run_dir(spark, "star")).fact_claims


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact measures of the latest snapshot's rows with the load time, keyed by row."""
    run, processed = _latest_processed(spark, data_dir)
    return facts.fact_projection(processed, run.load_time())


def customer_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each processed row's customer_id from the latest snapshot's customer dimension."""
    _, processed = _latest_processed(spark, data_dir)
    return facts.customer_key_lookup(processed, stage(dimensions.customer_profiles(processed), "customers"))


def region_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each processed row's region_id from the latest snapshot's region dimension."""
    _, processed = _latest_processed(spark, data_dir)
    return facts.region_key_lookup(processed, stage(dimensions.region_names(processed), "regions"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed rows' ingestion stamp as a zone-less timestamp, keyed by row."""
    _, processed = _latest_processed(spark, data_dir)
    return parse_stamps(processed).select(*domain.ROW_KEY, "ingestion_ts")


def dense_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row numbered 1..N in (source_file, line_no) order."""
    rows = DailyRun(spark, data_dir).policy_rows.select(*domain.ROW_KEY)
    return keys.with_gapless_ids(rows, "source_file", "line_no", "row_id")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the three warehouse tables built for the latest snapshot."""
    return reports.table_row_counts(star_for(spark, data_dir).tables())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the three tables before a load."""
    return checks.check_not_null(star_for(spark, data_dir).tables())


def fact_region_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the latest snapshot with their region name."""
    star = star_for(spark, data_dir)
    return reports.fact_region_join(star.fact_claims, star.dim_regions)


def top_profiles_by_policy_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customer profiles holding the most facts, ranked."""
    star = star_for(spark, data_dir)
    return reports.top_profiles_by_policy_count(star.fact_claims, star.dim_customers)


def post_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post-load report over the three tables as built (before checks)."""
    return star_report(star_for(spark, data_dir))


def previous_star(spark: SparkSession, data_dir: str) -> tuple[DailyRun, DataFrame, DataFrame]:
    """The previous snapshot's dimensions (as the warehouse holds them before
    today's load) and the latest snapshot's processed rows."""
    run = DailyRun(spark, data_dir)
    previous = run.processed(run.previous_snapshot)
    customers = stage(dimensions.dim_customers(previous), "customers")
    return run, customers, stage(dimensions.dim_regions(previous), "regions")


def customer_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot's profiles into the previous snapshot's
    customer dimension: existing ids stay, new profiles are appended."""
    run, existing, _ = previous_star(spark, data_dir)
    return dimensions.merge_customer_dimension(existing, run.processed())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the latest snapshot whose customer or region key is missing from
    the previous load's dimensions. Profiles and regions new today have no key there
    yet, which is what this measures before today's dimensions are loaded."""
    run, customers, regions = previous_star(spark, data_dir)
    rows = run.processed()
    return checks.unmatched_rows("fact_claims", "customer_id", rows, customers, {k: k for k in domain.PROFILE_KEYS}).unionByName(
        checks.unmatched_rows("fact_claims", "region_id", rows, regions, {"region": "region_name"})
    )


def orphan_fact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the latest snapshot with no customer in the previous load's
    customer dimension."""
    run, customers, _ = previous_star(spark, data_dir)
    found = checks.unmatched_rows("fact_claims", "customer_id", run.processed(), customers, {k: k for k in domain.PROFILE_KEYS})
    return found.select(F.col("violations").alias("orphans"))


# DuckDB oracles over the landing tables, each stating what the query above of
# the same name returns for the latest snapshot.

_STAR = sql.STAR

DIM_CUSTOMERS_SQL = _STAR + """
SELECT customer_id, age, age_group, sex, bmi, bmi_category, smoker, children, ingestion_ts FROM dim_customers
"""

DIM_REGIONS_SQL = _STAR + "\nSELECT region_id, region_name FROM dim_regions"

DISTINCT_CUSTOMERS_SQL = (
    "WITH " + sql.LATEST_SNAPSHOT + "," + sql.processed_cte("processed", "run") + """
SELECT age, sex, age_group, bmi, bmi_category, smoker, children, ingestion_timestamp,
       arg_min(source_file, (source_file, line_no)) AS first_source_file,
       arg_min(line_no, (source_file, line_no)) AS first_line_no
FROM processed
GROUP BY age, sex, age_group, bmi, bmi_category, smoker, children, ingestion_timestamp
"""
)

DISTINCT_REGIONS_SQL = (
    "WITH " + sql.LATEST_SNAPSHOT + "," + sql.processed_cte("processed", "run") + """
SELECT region, arg_min(source_file, (source_file, line_no)) AS first_source_file,
       arg_min(line_no, (source_file, line_no)) AS first_line_no
FROM processed GROUP BY region
"""
)

FACT_CLAIMS_SQL = _STAR + """
SELECT claim_id, customer_id, region_id, charges, charges_bucket, risk_score, pipeline_version, loaded_at
FROM facts
"""

FACT_PROJECTION_SQL = (
    "WITH " + sql.LATEST_SNAPSHOT + "," + sql.processed_cte("processed", "run") + """
SELECT source_file, line_no, charges, charges_bucket, risk_score, pipeline_version, load_ts AS loaded_at
FROM processed
"""
)

CUSTOMER_KEY_LOOKUP_SQL = _STAR + "\nSELECT source_file, line_no, customer_id FROM facts"
REGION_KEY_LOOKUP_SQL = _STAR + "\nSELECT source_file, line_no, region_id FROM facts"

PARSE_TIMESTAMPS_SQL = (
    "WITH " + sql.LATEST_SNAPSHOT + "," + sql.processed_cte("processed", "run") + """
SELECT source_file, line_no, CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_ts FROM processed
"""
)

DENSE_SURROGATE_KEYS_SQL = """
SELECT source_file, line_no, CAST(ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS BIGINT) AS row_id
FROM policy_rows
"""

TABLE_ROW_COUNTS_SQL = _STAR + """
SELECT 'dim_customers' AS table_name, COUNT(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_regions', COUNT(*) FROM dim_regions
UNION ALL SELECT 'fact_claims', COUNT(*) FROM facts
"""


def _null_counts_sql(table: str, source: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {source}"
        for c in columns
    )


CHECK_NOT_NULL_SQL = _STAR + "\n" + "\nUNION ALL ".join(
    [
        _null_counts_sql("dim_customers", "dim_customers", domain.DIM_CUSTOMERS_SCHEMA.fieldNames()),
        _null_counts_sql("dim_regions", "dim_regions", domain.DIM_REGIONS_SCHEMA.fieldNames()),
        _null_counts_sql("fact_claims", "facts", domain.FACT_CLAIMS_SCHEMA.fieldNames()),
    ]
)

FACT_REGION_JOIN_SQL = _STAR + """
SELECT f.claim_id, r.region_name, f.charges FROM facts f JOIN dim_regions r ON f.region_id = r.region_id
"""

TOP_PROFILES_BY_POLICY_COUNT_SQL = _STAR + """
, counts AS (
  SELECT customer_id, COUNT(*) AS fact_count FROM facts WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n.fact_count DESC, n.customer_id) AS INTEGER) AS rank,
       n.customer_id, c.age, c.sex, c.bmi, c.smoker, c.children, n.fact_count
FROM counts n JOIN dim_customers c ON c.customer_id = n.customer_id
ORDER BY n.fact_count DESC, n.customer_id
LIMIT 10
"""

POST_LOAD_REPORT_SQL = _STAR + f"""
SELECT 'row_count' AS section, 'dim_customers' AS name, CAST(COUNT(*) AS DOUBLE) AS value,
       CAST(NULL AS BIGINT) AS policy_count FROM dim_customers
UNION ALL SELECT 'row_count', 'dim_regions', COUNT(*), NULL FROM dim_regions
UNION ALL SELECT 'row_count', 'fact_claims', COUNT(*), NULL FROM facts
UNION ALL SELECT 'orphans', 'fact_claims', COUNT(*), NULL FROM facts f
  WHERE f.customer_id IS NULL OR f.customer_id NOT IN (SELECT customer_id FROM dim_customers)
UNION ALL SELECT 'avg_charges', r.region_name, {sql.round2('AVG(f.charges)')}, COUNT(*)
  FROM facts f JOIN dim_regions r ON f.region_id = r.region_id GROUP BY r.region_name
"""

# Load refused: the failed checks of the latest snapshot's three tables.
LOAD_JOB_SQL = _STAR + """
, nulls AS (""" + "\nUNION ALL ".join(
    [
        _null_counts_sql("dim_customers", "dim_customers", domain.DIM_CUSTOMERS_SCHEMA.fieldNames()),
        _null_counts_sql("dim_regions", "dim_regions", domain.DIM_REGIONS_SCHEMA.fieldNames()),
        _null_counts_sql("fact_claims", "facts", domain.FACT_CLAIMS_SCHEMA.fieldNames()),
    ]
) + """
)
SELECT table_name, column_name, 'not_null' AS "check", violations FROM nulls WHERE violations > 0
"""

# The previous snapshot's customer dimension merged with the latest snapshot's
# new profiles, numbered on from the previous maximum id.
_PREVIOUS_STAR = (
    "WITH " + sql.LATEST_SNAPSHOT + "," + sql.PREVIOUS_SNAPSHOT + ","
    + sql.processed_cte("processed", "run") + ","
    + sql.processed_cte("prev_processed", "prev_run") + ","
    + sql.dims_ctes("old", "prev_processed")
)

CUSTOMER_DIM_UPSERT_SQL = _PREVIOUS_STAR + """
, new_firsts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY age, sex, bmi, smoker, children ORDER BY source_file, line_no) AS k
  FROM processed p
  WHERE NOT EXISTS (
    SELECT 1 FROM old_customers c
    WHERE p.age IS NOT DISTINCT FROM c.age AND p.sex IS NOT DISTINCT FROM c.sex
      AND p.bmi IS NOT DISTINCT FROM c.bmi AND p.smoker IS NOT DISTINCT FROM c.smoker
      AND p.children IS NOT DISTINCT FROM c.children)
)
SELECT customer_id, age, age_group, sex, bmi, bmi_category, smoker, children, ingestion_ts FROM old_customers
UNION ALL
SELECT CAST((SELECT max(customer_id) FROM old_customers) + ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS BIGINT),
       age, age_group, sex, bmi, bmi_category, smoker, children, CAST(ingestion_timestamp AS TIMESTAMP)
FROM new_firsts WHERE k = 1
"""

_STALE_FACTS = _PREVIOUS_STAR + "," + sql.facts_cte("stale_facts", "processed", "old_customers", "old_regions")

CHECK_FOREIGN_KEYS_SQL = _STALE_FACTS + """
SELECT 'fact_claims' AS table_name, 'customer_id' AS column_name,
       COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM old_customers)) AS violations
FROM stale_facts
UNION ALL
SELECT 'fact_claims', 'region_id',
       COUNT(*) FILTER (WHERE region_id IS NULL OR region_id NOT IN (SELECT region_id FROM old_regions))
FROM stale_facts
"""

ORPHAN_FACT_COUNT_SQL = _STALE_FACTS + """
SELECT COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM old_customers)) AS orphans
FROM stale_facts
"""
