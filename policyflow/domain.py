"""Business constants of the policyholder premium book, kept in one place.

Operators take columns, thresholds and keys as arguments; the values below are
the defaults the jobs pass in.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import types as T

# The seven value fields of a landed policy line, in file order.
VALUE_COLUMNS = ["age", "sex", "bmi", "children", "smoker", "region", "charges"]

# Typed schema of one landed line; fields bind by position.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("bmi", T.DoubleType()),
        T.StructField("children", T.IntegerType()),
        T.StructField("smoker", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("charges", T.DoubleType()),
    ]
)

# Columns that identify a landed row: the file it came from and its data line.
ROW_KEY = ["source_file", "line_no"]

POLICY_ROW_COLUMNS = ROW_KEY + VALUE_COLUMNS

# Fields that must be present for a row to be usable.
CRITICAL_COLUMNS = ["age", "bmi", "charges", "smoker", "region"]

# Fields that a row needs for the warehouse, which accepts no nulls.
LOADABLE_COLUMNS = CRITICAL_COLUMNS + ["sex", "children"]

# Accepted ranges: 0 < age <= 120, bmi > 0, charges > 0.
AGE_MIN_EXCLUSIVE = 0
AGE_MAX_INCLUSIVE = 120

# Text columns that are trimmed and lower-cased.
TEXT_COLUMNS = ["sex", "smoker", "region"]

# Band edges, each band closed below and open above; the last label takes the rest.
BMI_BANDS = [(18.5, "underweight"), (25.0, "normal"), (30.0, "overweight")]
BMI_TOP_LABEL = "obese"
AGE_BANDS = [(25, "young adult"), (40, "adult"), (60, "middle_aged")]
AGE_TOP_LABEL = "senior"
CHARGES_BANDS = [(5000, "low"), (15000, "medium"), (30000, "high")]
CHARGES_TOP_LABEL = "very_high"

# Risk score weights: bmi*0.3 + 50 for a smoker + age*0.2, rounded to 2 places.
RISK_BMI_WEIGHT = 0.3
RISK_SMOKER_POINTS = 50
RISK_AGE_WEIGHT = 0.2
RISK_DECIMALS = 2
SMOKER_YES = "yes"

PIPELINE_VERSION = "1.0.0"

# Text format of the ingestion stamp, and of folder name stamps.
STAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
FOLDER_STAMP_FORMAT = "yyyyMMdd_HHmmss"
FOLDER_STAMP_PATTERN = r"^[0-9]{8}_[0-9]{6}$"

# Object store roots and folder prefixes.
RAW_ROOT = "s3a://landing-raw"
INBOX_ROOT = "s3a://landing-inbox"
RAW_FOLDER_PREFIX = "insurance_"
UPLOAD_FOLDER_PREFIX = "upload_"
PROCESSED_FOLDER_PREFIX = "transformed_"
SUCCESS_MARKER = "_SUCCESS"

# Daily schedule, relative to the stamp of the raw snapshot a run works on:
# the transform starts an hour after landing, the load half an hour later,
# and the next landing is a day after the previous one.
TRANSFORM_DELAY = timedelta(hours=1)
LOAD_DELAY = timedelta(hours=1, minutes=30)
LANDING_INTERVAL = timedelta(days=1)
# Run time stamped on rows when a query over all snapshots is given none.
DEFAULT_RUN_TIME = datetime(2026, 3, 11, 7)
# Agreed bounds of premium divided by claim amount, both allowed.
CLAIM_RATIO_BOUNDS = (0.5, 20.0)
# A data file modified more than this after its folder stamp is late.
LATE_FILE_AFTER = timedelta(hours=1)

# Profile identity of a customer: region is not part of it.
PROFILE_KEYS = ["age", "sex", "bmi", "smoker", "children"]
# All profile attributes kept in the customer dimension.
PROFILE_COLUMNS = ["age", "sex", "age_group", "bmi", "bmi_category", "smoker", "children"]

# Warehouse table layouts, in column order.
DIM_CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("bmi", T.DoubleType()),
        T.StructField("bmi_category", T.StringType()),
        T.StructField("smoker", T.StringType()),
        T.StructField("children", T.IntegerType()),
        T.StructField("ingestion_ts", T.TimestampNTZType()),
    ]
)
DIM_REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
    ]
)
FACT_CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("charges", T.DoubleType()),
        T.StructField("charges_bucket", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
WAREHOUSE_SCHEMAS = {
    "dim_customers": DIM_CUSTOMERS_SCHEMA,
    "dim_regions": DIM_REGIONS_SCHEMA,
    "fact_claims": FACT_CLAIMS_SCHEMA,
}
# Primary keys and other unique columns of the warehouse tables.
UNIQUE_KEYS = [
    ("dim_customers", "customer_id"),
    ("dim_regions", "region_id"),
    ("dim_regions", "region_name"),
    ("fact_claims", "claim_id"),
]
# Foreign keys of the fact table: (fact column, dimension table).
FOREIGN_KEYS = [("customer_id", "dim_customers"), ("region_id", "dim_regions")]

# Columns of a processed snapshot, in order.
PROCESSED_COLUMNS = POLICY_ROW_COLUMNS + [
    "bmi_category",
    "age_group",
    "risk_score",
    "charges_bucket",
    "ingestion_timestamp",
    "pipeline_version",
]
