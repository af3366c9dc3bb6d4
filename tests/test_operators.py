"""Operator tests on small rows built here, including odd ones."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow import domain
from policyflow import functions as fn
from policyflow.operators import checks, dimensions, enrich, facts, keys, profiles, reports, validate
from policyflow.operators.stamps import parse_timestamps

RUN = datetime(2026, 6, 24, 12, 0, 0)
LOAD = datetime(2026, 6, 24, 12, 30, 0)

SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(domain.RAW_SCHEMA.fields)
)

# Ten clean policies: (age, sex, bmi, children, smoker, region, charges) and the
# expected bmi_category, age_group, risk_score and charges_bucket.
CLEAN = [
    (22, "male", 21.3, 0, "no", "harbour", 3120.4, "normal", "young adult", 10.79, "low"),
    (24, "female", 31.6, 2, "yes", "upland", 38210.75, "obese", "young adult", 64.28, "very_high"),
    (29, "female", 17.9, 1, "no", "harbour", 4999.99, "underweight", "adult", 11.17, "low"),
    (35, "male", 26.4, 3, "no", "lakeside", 7450.1, "overweight", "adult", 14.92, "medium"),
    (39, "female", 24.8, 0, "yes", "upland", 21875.0, "normal", "adult", 65.24, "high"),
    (41, "male", 29.2, 4, "no", "harbour", 9120.65, "overweight", "middle_aged", 16.96, "medium"),
    (52, "female", 35.5, 2, "no", "lakeside", 12680.3, "obese", "middle_aged", 21.05, "medium"),
    (58, "male", 22.2, 1, "no", "lakeside", 14010.0, "normal", "middle_aged", 18.26, "medium"),
    (63, "female", 27.6, 0, "no", "upland", 16540.25, "overweight", "senior", 20.88, "high"),
    (71, "male", 30.4, 0, "yes", "harbour", 47300.0, "obese", "senior", 73.32, "very_high"),
]


def rows_df(spark, values, file="s3a://landing-raw/insurance_20260624_120000/part-00000-c000.csv"):
    data = [(file, i + 1, *v[:7]) for i, v in enumerate(values)]
    return spark.createDataFrame(data, SCHEMA)


def test_clean_rows_pass_and_enrich(spark):
    df = rows_df(spark, CLEAN)
    valid = validate.validate_policies(df)
    assert valid.count() == 10
    out = enrich.enrich_policies(valid, RUN).orderBy("line_no").collect()
    assert len(out) == 10
    for row, expected in zip(out, CLEAN):
        assert (row.bmi_category, row.age_group, row.risk_score, row.charges_bucket) == expected[7:]
        assert row.ingestion_timestamp == "2026-06-24 12:00:00"
        assert row.pipeline_version == "1.0.0"
    assert out[0].asDict().keys() >= set(domain.PROCESSED_COLUMNS)


def test_region_averages_of_clean_rows(spark):
    report = reports.avg_charges_by_region(rows_df(spark, CLEAN)).collect()
    got = {r.region_name: (r.avg_charges, r.policy_count) for r in report}
    expected = {"upland": (25542.0, 3), "harbour": (16135.26, 4), "lakeside": (11380.1333, 3)}
    for region, (avg, n) in expected.items():
        assert got[region][1] == n
        assert abs(got[region][0] - avg) <= 0.0100001
    assert [r.region_name for r in report] == ["upland", "harbour", "lakeside"]


def test_dirty_rows_keep_only_the_good_one(spark):
    dirty = [
        (None, "female", 22.0, 0, "yes", "upland", 9000.0),
        (130, "female", 23.5, 2, "no", "lakeside", 8200.0),
        (51, "female", 0.0, 1, "no", "harbour", 7300.0),
        (26, "male", 28.0, 2, "no", "lakeside", -1.5),
        (44, "male", 25.1, 1, "no", "harbour", 6100.0),
    ]
    df = rows_df(spark, dirty)
    assert [r.line_no for r in validate.validate_policies(df).collect()] == [5]
    reasons = {r.line_no: r.reason for r in validate.invalid_row_reasons(df).collect()}
    assert reasons == {1: "null_age", 2: "age_out_of_range", 3: "bmi_not_positive", 4: "charges_not_positive"}


def test_validation_edges(spark):
    nan, inf = float("nan"), float("inf")
    edge = [
        (0, "f", 20.0, 0, "no", "a", 100.0),
        (1, "f", 20.0, 0, "no", "a", 100.0),
        (120, "f", 20.0, 0, "no", "a", 100.0),
        (121, "f", 20.0, 0, "no", "a", 100.0),
        (30, "f", 0.0, 0, "no", "a", 100.0),
        (30, "f", nan, 0, "no", "a", 100.0),
        (30, "f", 20.0, 0, "no", "a", 0.0),
        (30, "f", 20.0, 0, "no", "a", nan),
        (30, "f", inf, 0, "no", "a", 100.0),
        (30, None, 20.0, None, "y", "   ", 100.0),
    ]
    df = rows_df(spark, edge)
    kept = sorted(r.line_no for r in validate.validate_policies(df).collect())
    assert kept == [2, 3, 9, 10]
    ranged = sorted(r.line_no for r in validate.filter_valid_ranges(df).collect())
    assert ranged == [2, 3, 9, 10]
    present = sorted(r.line_no for r in validate.drop_null_critical(df).collect())
    assert present == [1, 2, 3, 4, 5, 7, 9, 10]
    counts = validate.validation_counts(df).collect()[0]
    assert (counts.rows_read, counts.rows_valid, counts.rows_dropped, counts.rows_written) == (10, 4, 6, 4)


def test_band_edges_fall_in_the_higher_band(spark):
    df = spark.createDataFrame(
        [(18.5, 25, 5000.0), (25.0, 40, 15000.0), (30.0, 60, 30000.0), (None, None, None), (float("nan"), -3, float("nan")), (-1.0, 0, -5.0)],
        "bmi double, age int, charges double",
    )
    out = df.select(
        fn.bmi_category("bmi").alias("b"), fn.age_group("age").alias("a"), fn.charges_bucket("charges").alias("c")
    ).collect()
    assert [tuple(r) for r in out] == [
        ("normal", "adult", "medium"),
        ("overweight", "middle_aged", "high"),
        ("obese", "senior", "very_high"),
        ("obese", "senior", "very_high"),
        ("obese", "young adult", "very_high"),
        ("underweight", "young adult", "low"),
    ]


def test_text_normalisation_and_smoker_score(spark):
    # Made-up spellings of the kind partner files carry.
    values = [
        (40, " Male ", 20.0, 0, " YES ", "  ", 100.0),
        (40, "F\t", 20.0, 0, "y", "Metro\u00a0", 100.0),
        (40, "ＦＥＭＡＬＥ", 20.0, 0, "true", "métro", 100.0),
        (40, None, 20.0, 0, None, None, 100.0),
    ]
    df = rows_df(spark, values)
    once = enrich.normalize_text(df)
    twice = enrich.normalize_text(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = once.orderBy("line_no").collect()
    assert [(r.sex, r.smoker, r.region) for r in rows] == [
        ("male", "yes", ""),
        ("f\t", "y", "metro\u00a0"),
        ("ｆｅｍａｌｅ", "true", "métro"),
        (None, None, None),
    ]
    scores = [r.risk_score for r in enrich.with_risk_score(df).orderBy("line_no").collect()]
    assert scores == [64.0, 14.0, 14.0, 14.0]


def test_risk_score_special_values(spark):
    df = spark.createDataFrame(
        [(None, 20.0, "no"), (30, None, "no"), (30, float("nan"), "no"), (30, float("inf"), "yes")],
        "age int, bmi double, smoker string",
    )
    out = [r[0] for r in df.select(fn.risk_score("bmi", "smoker", "age")).collect()]
    assert out[0] is None and out[1] is None
    assert math.isnan(out[2])
    assert out[3] == float("inf")


def test_lineage_and_parse_timestamps(spark):
    df = enrich.with_lineage(rows_df(spark, CLEAN[:2]), RUN)
    parsed = parse_timestamps(df).select("ingestion_ts").distinct().collect()
    assert parsed[0].ingestion_ts == RUN
    assert "ingestion_timestamp" not in parse_timestamps(df).columns
    bad = df.withColumn("ingestion_timestamp", F.lit("not a time"))
    with pytest.raises(Exception):
        parse_timestamps(bad).collect()


def processed(spark, values, run=RUN):
    return enrich.enrich_policies(validate.validate_policies(rows_df(spark, values)), run)


def test_star_schema_keys_and_columns(spark):
    # Repeated profile in two regions: one customer, two facts.
    values = [CLEAN[0], CLEAN[1], CLEAN[0][:5] + ("northwest",) + CLEAN[0][6:], CLEAN[2], CLEAN[1]]
    p = processed(spark, values)
    customers = dimensions.dim_customers(p).orderBy("customer_id").collect()
    assert [c.customer_id for c in customers] == [1, 2, 3]
    assert customers[0].sex == "male" and customers[0].age_group == "young adult"
    assert customers[0].ingestion_ts == RUN
    regions = dimensions.dim_regions(p).orderBy("region_id").collect()
    assert [(r.region_id, r.region_name) for r in regions] == [(1, "harbour"), (2, "upland"), (3, "northwest")]
    fact = facts.fact_claims(p, dimensions.customer_profiles(p), dimensions.region_names(p), LOAD)
    rows = fact.orderBy("claim_id").collect()
    assert [(f.claim_id, f.customer_id, f.region_id) for f in rows] == [(1, 1, 1), (2, 2, 2), (3, 1, 3), (4, 3, 1), (5, 2, 2)]
    assert rows[0].loaded_at == LOAD
    assert fact.columns == domain.FACT_CLAIMS_SCHEMA.fieldNames()
    assert dimensions.dim_customers(p).columns == domain.DIM_CUSTOMERS_SCHEMA.fieldNames()


def test_null_profile_fields_match_nulls(spark):
    values = [
        (40, None, 20.0, None, "no", "a", 100.0),
        (40, None, 20.0, None, "no", "b", 200.0),
        (40, "f", 20.0, 1, "no", "a", 300.0),
    ]
    p = processed(spark, values)
    looked_up = facts.customer_key_lookup(p, dimensions.customer_profiles(p)).orderBy("line_no").collect()
    assert [r.customer_id for r in looked_up] == [1, 1, 2]
    nulls = {(r.table_name, r.column_name): r.violations for r in checks.check_not_null({"dim_customers": dimensions.dim_customers(p)}).collect()}
    assert nulls[("dim_customers", "sex")] == 1 and nulls[("dim_customers", "children")] == 1
    assert nulls[("dim_customers", "age")] == 0


def test_checks_count_injected_violations(spark):
    dim_c = spark.createDataFrame([(1,), (2,), (2,)], "customer_id bigint")
    dim_r = spark.createDataFrame([(1, "a"), (2, "a")], "region_id bigint, region_name string")
    fact = spark.createDataFrame([(1, 1, 1), (2, 9, 1), (3, None, 3), (3, 2, 2)], "claim_id bigint, customer_id bigint, region_id bigint")
    tables = {"dim_customers": dim_c, "dim_regions": dim_r, "fact_claims": fact}
    unique = {(r.table_name, r.column_name): r.violations for r in checks.check_unique_keys(tables, domain.UNIQUE_KEYS).collect()}
    assert unique == {
        ("dim_customers", "customer_id"): 1,
        ("dim_regions", "region_id"): 0,
        ("dim_regions", "region_name"): 1,
        ("fact_claims", "claim_id"): 1,
    }
    fk = {r.column_name: r.violations for r in checks.check_foreign_keys("fact_claims", fact, [("customer_id", dim_c), ("region_id", dim_r)]).collect()}
    assert fk == {"customer_id": 2, "region_id": 1}
    assert checks.orphan_fact_count(fact, dim_c).collect()[0].orphans == 2
    failures = checks.constraint_failures(tables, domain.UNIQUE_KEYS, domain.FOREIGN_KEYS).collect()
    assert {(r.table_name, r.column_name, r.check) for r in failures} == {
        ("dim_customers", "customer_id", "unique"),
        ("dim_regions", "region_name", "unique"),
        ("fact_claims", "claim_id", "unique"),
        ("fact_claims", "customer_id", "foreign_key"),
        ("fact_claims", "region_id", "foreign_key"),
        ("fact_claims", "customer_id", "not_null"),
    }


def test_expectations(spark):
    df = rows_df(spark, [(40, "f", float("nan"), 0, "no", "a", -1.0), (40, "f", None, 0, "no", "a", float("inf")), CLEAN[0][:7]])
    pos = {r.column_name: (r.null_count, r.violations, r.passed) for r in checks.expect_positive(df, ["charges", "bmi"]).collect()}
    assert pos == {"charges": (0, 1, False), "bmi": (1, 1, False)}
    nn = {r.column_name: (r.row_count, r.null_count) for r in checks.expect_not_null(df, ["bmi", "smoker"]).collect()}
    assert nn == {"bmi": (3, 1), "smoker": (3, 0)}
    dup = checks.expect_no_duplicates(rows_df(spark, [CLEAN[0], CLEAN[0], CLEAN[1]]), domain.VALUE_COLUMNS).collect()[0]
    assert (dup.row_count, dup.distinct_count, dup.duplicate_rows, dup.passed) == (3, 2, 1, False)
    ratio = checks.expect_ratio_between(
        spark.createDataFrame([(10.0, 2.0), (1.0, 0.0), (None, 1.0), (100.0, 1.0)], "a double, b double"), "a", "b", 1.0, 10.0
    ).collect()[0]
    assert tuple(ratio) == (4, 2, 1, False)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_gapless_ids_match_row_number(spark, partitions):
    # One file holds most rows.
    data = [("f-hot", i) for i in range(0, 3000, 2)] + [(f"f-{j % 7}", 10 * j + 5) for j in range(400)]
    df = spark.createDataFrame(data, "g string, p bigint").repartition(partitions)
    got = keys.with_gapless_ids(df, "g", "p", "id").collect()
    ordered = sorted(data)
    expected = {row: i + 1 for i, row in enumerate(ordered)}
    assert sorted(r.id for r in got) == list(range(1, len(data) + 1))
    assert all(expected[(r.g, r.p)] == r.id for r in got)
    shifted = keys.with_gapless_ids(df, "g", "p", "id", start=101).agg(F.min("id"), F.max("id")).collect()[0]
    assert tuple(shifted) == (101, 100 + len(data))


def test_salted_lookup_equals_plain_join(spark):
    rows = spark.createDataFrame(
        [("s", i, "hot" if i % 3 else f"k{i % 11}") for i in range(600)] + [("s", 1000, None)], "source_file string, line_no bigint, k string"
    )
    dim = spark.createDataFrame([("hot", 1), *[(f"k{i}", i + 2) for i in range(11)], (None, 99)], "k string, v bigint")
    expect = {r.line_no: r.v for r in rows.alias("a").join(dim.alias("b"), F.col("a.k").eqNullSafe(F.col("b.k")), "left").select("line_no", "v").collect()}
    # The salted shuffle path (dimension too large to broadcast) and the broadcast path.
    salted_df = keys.lookup(rows, dim, [("k", "k")], ["v"], rows_per_split=20, max_broadcast_rows=0)
    salted = salted_df.collect()
    assert len(salted) == 601
    assert {r.line_no: r.v for r in salted} == expect
    plan = salted_df._jdf.queryExecution().executedPlan().toString()
    assert "explode" in plan and "_salt" in plan
    broadcast = keys.lookup(rows, dim, [("k", "k")], ["v"]).collect()
    assert {r.line_no: r.v for r in broadcast} == expect


def test_customer_dimension_merge_is_idempotent(spark):
    old = processed(spark, CLEAN[:3])
    existing = dimensions.dim_customers(old)
    new_rows = processed(spark, [CLEAN[2], CLEAN[3], CLEAN[0], CLEAN[4]], run=LOAD)
    merged = dimensions.merge_customer_dimension(existing, new_rows)
    got = merged.orderBy("customer_id").collect()
    assert [r.customer_id for r in got] == [1, 2, 3, 4, 5]
    assert got[3].age == 35 and got[4].age == 39 and got[3].ingestion_ts == LOAD and got[0].ingestion_ts == RUN
    again = dimensions.merge_customer_dimension(merged, new_rows)
    assert sorted(again.collect()) == sorted(got)


def test_book_changes(spark):
    a = [CLEAN[0], CLEAN[0], CLEAN[1], CLEAN[2]]
    b = [CLEAN[0], CLEAN[1], CLEAN[1], CLEAN[3]]
    df = rows_df(spark, a, "s3a://r/insurance_20260101_060000/p.csv").unionByName(rows_df(spark, b, "s3a://r/insurance_20260102_060000/p.csv"))
    out = {r.snapshot.rsplit("/", 1)[1]: (r.previous_snapshot, r.rows, r.added, r.removed) for r in profiles.book_changes_between_snapshots(df).collect()}
    assert out["insurance_20260101_060000"] == (None, 4, 4, 0)
    assert out["insurance_20260102_060000"][1:] == (4, 2, 2)


def test_untidy_text_profile(spark):
    df = rows_df(spark, [(1, " A", 1.0, 0, "no", "x", 1.0), (1, "a", 1.0, 0, None, "x ", 1.0), (1, None, 1.0, 0, "No", "x", 1.0)])
    got = {r.column_name: tuple(r)[1:] for r in profiles.untidy_text_profile(df).collect()}
    assert got == {"sex": (1, 1, 2, 1), "smoker": (1, 1, 2, 1), "region": (0, 1, 2, 1)}


def test_top_profiles_rank_ties_by_id(spark):
    fact = spark.createDataFrame([(i, c) for i, c in enumerate([3, 3, 1, 1, 2, 2, 5])], "claim_id bigint, customer_id bigint")
    dims = spark.createDataFrame([(c, 30 + c, "f", 20.0, "no", 0) for c in range(1, 6)], "customer_id bigint, age int, sex string, bmi double, smoker string, children int")
    got = reports.top_profiles_by_policy_count(fact, dims, k=3).orderBy("rank").collect()
    assert [(r.rank, r.customer_id, r.fact_count) for r in got] == [(1, 1, 2), (2, 2, 2), (3, 3, 2)]


def test_mixed_stamps_do_not_multiply_facts(spark):
    # One profile processed under two run times: one customer, one fact per row.
    first = processed(spark, [CLEAN[0], CLEAN[1]], run=RUN)
    second = enrich.enrich_policies(
        validate.validate_policies(rows_df(spark, [CLEAN[0]], "s3a://landing-raw/insurance_20260625_120000/part-00000-c000.csv")),
        LOAD,
    )
    both = first.unionByName(second)
    customers = dimensions.customer_profiles(both)
    assert customers.count() == 2
    assert customers.where("age = 22").collect()[0].ingestion_ts == RUN
    fact = facts.fact_claims(both, customers, dimensions.region_names(both), LOAD)
    assert fact.count() == 3
    assert fact.where("customer_id IS NULL").count() == 0


def test_fact_keys_same_on_salted_path(spark, monkeypatch):
    from helpers import data_dir
    from policyflow.plans.daily import DailyRun

    p = DailyRun(spark, data_dir("odd")).processed()
    customers, regions = dimensions.customer_profiles(p), dimensions.region_names(p)
    plain = {r.claim_id: (r.customer_id, r.region_id) for r in facts.fact_claims(p, customers, regions, LOAD).collect()}
    monkeypatch.setattr(keys, "MAX_BROADCAST_DIM_ROWS", 0)
    monkeypatch.setattr(keys, "ROWS_PER_SPLIT", 50)
    salted_df = facts.fact_claims(p, customers, regions, LOAD)
    salted = {r.claim_id: (r.customer_id, r.region_id) for r in salted_df.collect()}
    assert salted == plain
    assert all(c is not None and r is not None for c, r in salted.values())


def test_hot_key_spreads_over_join_partitions(spark):
    # A third of the rows share one key; salting must spread them out.
    rows = spark.range(30000).select(
        F.lit("f").alias("source_file"),
        F.col("id").alias("line_no"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("k"),
    )
    dim = spark.range(997).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"), F.col("id").alias("v")).union(
        spark.createDataFrame([("hot", -1)], "k string, v bigint")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        joined = keys.lookup(rows, dim, [("k", "k")], ["v"], rows_per_split=500, max_broadcast_rows=0)
        sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 30000
        assert max(sizes) < 0.2 * 30000
        assert joined.where("v IS NULL").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_lookup_in_a_large_dimension_sorts_no_rows(spark):
    rows = spark.range(50).selectExpr("concat('f', id % 3) AS source_file", "id AS line_no", "id % 7 AS k")
    dim = spark.range(5).selectExpr("id AS k", "id * 10 AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = keys.lookup(rows, dim, [("k", "k")], ["v"], max_broadcast_rows=0)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
        assert {(r.k, r.v) for r in found.collect()} == {(k, k * 10 if k < 5 else None) for k in range(7)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
