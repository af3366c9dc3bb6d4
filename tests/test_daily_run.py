"""A whole day on files, repeated loads, and the expected premium."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from policyflow import domain
from policyflow.plans import claims, day, history
from policyflow.plans.daily import processed_rows
from policyflow.sources import files, landing
from policyflow.sources.warehouse import Warehouse

FOLDER = "s3a://landing-inbox/upload_20260311_141500"
TIMES = day.RunTimes(datetime(2026, 3, 12, 6), datetime(2026, 3, 12, 6, 25), datetime(2026, 3, 12, 6, 50))
ROWS = "source_file string, line_no bigint, age int, sex string, bmi double, children int, smoker string, region string, charges double"


def upload(spark, folder=FOLDER):
    # Made-up policies: a repeated one, one without sex, one without a valid age.
    text = [
        "age,sex,bmi,children,smoker,region,charges",
        "31, Female,24.5,1,no,Harbour,4100.5",
        "31,female,24.5,1,no,upland,5200",
        "",
        "44,,30.0,2,yes,upland,9100",
        "0,male,30.0,2,yes,upland,9100",
        "52,male,30.0,0,yes,harbour,31000\r",
    ]
    rows = [(f"{folder}/{name}.csv", i, line) for name in "ba" for i, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_day_runs_on_files_alone(spark, scratch):
    older = upload(spark, "s3a://landing-inbox/upload_20260310_141500")
    lines = upload(spark).unionByName(older)
    where = [f"{scratch}/{name}" for name in ("store", "processed", "warehouse")]
    assert day.run_day(lines, TIMES, *where).isEmpty()
    got = day.described_facts(Warehouse(spark, where[2])).orderBy("claim_id").collect()
    assert [(r.claim_id, r.customer_id, r.region_id) for r in got] == [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 1, 1), (5, 1, 2), (6, 2, 1)]
    assert got[2].asDict() == {
        "claim_id": 3, "customer_id": 2, "age": 52, "age_group": "middle_aged", "sex": "male", "bmi": 30.0,
        "bmi_category": "obese", "smoker": "yes", "children": 0, "ingestion_ts": TIMES.transform, "region_id": 1,
        "region_name": "harbour", "charges": 31000.0, "charges_bucket": "very_high", "risk_score": 69.4,
        "pipeline_version": "1.0.0", "loaded_at": TIMES.load,
    }
    with pytest.raises(FileExistsError):
        day.run_day(lines, TIMES, *where)


def test_broken_landing_can_be_repeated(spark, scratch, monkeypatch):
    land = lambda: landing.land_upload(upload(spark), FOLDER, domain.RAW_ROOT, TIMES.landing, scratch)
    with monkeypatch.context() as broken:
        broken.setattr(files, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            land()
    _, summary = land()
    assert (summary["files"], summary["lines"]) == (2, 14)
    with open(f"{scratch}/landing-raw/insurance_20260312_060000/a.csv", newline="") as file:
        assert file.read().endswith("\n52,male,30.0,0,yes,harbour,31000\r\n")


def test_failed_load_leaves_earlier_tables(spark, scratch):
    warehouse = Warehouse(spark, scratch, {"a": domain.DIM_REGIONS_SCHEMA, "b": domain.DIM_REGIONS_SCHEMA})
    one = spark.createDataFrame([(1, "harbour")], domain.DIM_REGIONS_SCHEMA)
    warehouse.overwrite_all({"a": one, "b": one})
    broken = one.withColumn("region_name", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.overwrite_all({"a": one.unionByName(one), "b": broken})
    assert (warehouse.read("a").count(), warehouse.read("b").count()) == (1, 1)


def snapshot(spark, number, ages):
    file = f"s3a://landing-raw/insurance_2026010{number}_060000/part-0.csv"
    return spark.createDataFrame([(file, i, a, "f", 20.0, 0, "no", f"r{a}", 10.0) for i, a in enumerate(ages, 1)], ROWS)


def test_reloaded_snapshot_keeps_ids_and_other_days(spark, scratch):
    schemas = {name: domain.WAREHOUSE_SCHEMAS[name] for name in ("dim_customers", "dim_regions")}
    warehouse = Warehouse(spark, scratch, schemas)
    history.load_snapshots(warehouse, snapshot(spark, 2, [30, 40]))
    history.load_snapshots(warehouse, snapshot(spark, 1, [50, 40]))
    facts = history.load_snapshots(warehouse, snapshot(spark, 2, [40, 60]))
    got = sorted((r.source_file[35], r.line_no, r.customer_id, r.region_id) for r in facts.collect())
    assert [x[1:] for x in got] == [(1, 3, 3), (2, 2, 2), (1, 2, 2), (2, 4, 4)]


def test_customer_history_over_separate_loads(spark, scratch):
    warehouse = Warehouse(spark, scratch, {"customer_history": history.CUSTOMER_HISTORY_SCHEMA})
    for number, ages in ((1, [50, 40]), (2, [30, 40]), (3, [50]), (3, [50])):
        history.update_customer_history(warehouse, processed_rows(snapshot(spark, number, ages), datetime(2026, 1, 1)))
    got = warehouse.read("customer_history").orderBy("customer_id").collect()
    assert [(r.customer_id, r.age, r.first_snapshot[-8], r.last_snapshot[-8]) for r in got] == [
        (1, 50, "1", "3"), (2, 40, "1", "2"), (3, 30, "2", "2")
    ]


def test_fit_matches_least_squares(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(200, 2)) * [1, 100] + [5, 1000]
    y = x @ [3.0, -0.2] + random.normal(size=200)
    # The third input follows from the first, the fourth is constant.
    rows = spark.createDataFrame([(float(a), float(b), 2 * float(a), 1.0, float(t)) for (a, b), t in zip(x, y)], "a double, b double, c double, d double, t double")
    got = claims.fitted(rows, "t", ["a", "b", "c", "d"], "fit").toPandas()
    design = np.column_stack([np.ones(200), x])
    assert np.allclose(got["fit"], design @ np.linalg.lstsq(design, y, rcond=None)[0])
    assert claims.fitted(rows.where("a is null"), "t", ["a", "b"], "fit").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_tables_run(spark, folder):
    premiums = claims.expected_premium(spark, data_dir(folder)).agg(F.sum("charges"), F.sum("expected_charges")).first()
    assert premiums[1] == pytest.approx(premiums[0])
    assert day.daily_run(spark, data_dir(folder)).count() > 0
