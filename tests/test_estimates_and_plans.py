"""Approximate queries stay within their stated error against exact answers,
and the physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from policyflow.functions import normalized
from policyflow.functions.paths import folder_of
from policyflow.operators import validate
from policyflow.plans import load, reports
from policyflow.plans.daily import DailyRun


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_profiles_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.snapshot: (r.approx_profiles, r.rows_valid) for r in reports.approx_distinct_profiles(spark, path).collect()}
    valid = validate.validate_policies(DailyRun(spark, path).policy_rows)
    exact = {
        r.snapshot: (r.profiles, r.rows)
        for r in valid.groupBy(folder_of("source_file").alias("snapshot"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(
            valid.select(
                folder_of("source_file").alias("snapshot"), "age", normalized("sex").alias("s"), "bmi",
                normalized("smoker").alias("k"), "children",
            )
            .distinct()
            .groupBy("snapshot")
            .agg(F.count(F.lit(1)).alias("profiles")),
            "snapshot",
        )
        .collect()
    }
    assert set(got) == set(exact)
    for snap, (approx, rows) in got.items():
        profiles, exact_rows = exact[snap]
        assert rows == exact_rows
        assert abs(approx - profiles) <= 0.05 * profiles


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bounds(spark, folder):
    path = data_dir(folder)
    got = {r.region_name: r for r in reports.approx_charges_quantiles_by_region(spark, path).collect()}
    processed = DailyRun(spark, path).processed()
    values: dict[str, list[float]] = {}
    for r in processed.select("region", "charges").collect():
        values.setdefault(r.region, []).append(r.charges)
    assert set(got) == set(values)
    for region, xs in values.items():
        xs.sort()
        n = len(xs)
        row = got[region]
        assert row.policy_count == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n < 100:
                assert v == xs[max(1, math.ceil(q * n)) - 1]
            else:
                ranks = [i + 1 for i, x in enumerate(xs) if x == v]
                assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_one_snapshot_and_few_columns(spark):
    df = reports.avg_charges_by_region(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "StringStartsWith(source_file,s3a://landing-raw/insurance_" in plan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "line_no" not in read_schema and "sex" not in read_schema and "children" not in read_schema
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_fact_plan_has_no_python_and_bounded_rank_windows(spark):
    df = load.fact_claims(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    specs = re.findall(r"row_number\(\) windowspecdefinition\(([^)]*)\)", plan)
    for spec in specs:
        # Only the table of file ranks, one row per file, is numbered by a window.
        assert re.fullmatch(r"source_file#\d+ ASC NULLS FIRST, specifiedwindowframe\(RowFrame, unboundedpreceding\$\(", spec), spec
