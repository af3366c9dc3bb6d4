"""Sources and sinks: line scans, lenient CSV parsing, landing, Parquet
snapshots, the warehouse tables and the jobs that use them."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from policyflow import domain
from policyflow.plans.load import run_load
from policyflow.plans.transform import run_transform
from policyflow.sources import csv as csv_source
from policyflow.sources import landing, listing, snapshots
from policyflow.sources.warehouse import Warehouse

# ---------------------------------------------------------------------------
# A plain-Python statement of the lenient CSV rules to compare against.


def _split(line: str) -> list[str]:
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def _unquote(field):
    if field is None:
        return None
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        field = field[1:-1]
    return field or None


def _int(field):
    import re

    if field is None or not re.fullmatch(r"-?[0-9]+", field):
        return None
    value = int(field)
    return value if -(2**31) <= value < 2**31 else None


def _double(field):
    import re

    if field is None:
        return None
    if field == "NaN":
        return float("nan")
    if re.fullmatch(r" *[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)? *", field):
        return float(field.strip())
    return None


def python_parse(source_file, line_no, line):
    if line_no == 1:
        return None
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None
    parts = _split(line)
    fields = [_unquote(parts[i]) if i < len(parts) else None for i in range(7)]
    return (
        source_file,
        line_no,
        _int(fields[0]),
        fields[1],
        _double(fields[2]),
        _int(fields[3]),
        fields[4],
        fields[5],
        _double(fields[6]),
    )


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _check_parse(spark, lines):
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    got = {(r.source_file, r.line_no): tuple(r) for r in csv_source.parse_policy_lines(df).collect()}
    expected = {}
    for s, n, line in lines:
        row = python_parse(s, n, line)
        if row is not None:
            expected[(s, n)] = row
    assert set(got) == set(expected)
    for k, row in expected.items():
        assert all(_same(x, y) for x, y in zip(got[k], row)), (row, got[k])


def test_parse_made_up_lines(spark):
    # Made-up lines with the kinds of damage partner files carry.
    f = "s3a://landing-inbox/upload_20260101_141500/x.csv"
    lines = [
        (f, 1, "\ufeffAGE,SEX,BMI,CHILDREN,SMOKER,REGION,CHARGES"),
        (f, 2, "35,female,25.0,0,no,metro,14697.92"),
        (f, 3, ""),
        (f, 4, "\r"),
        (f, 5, " 42,male,1e1,42.0,yes,plains,NaN"),
        (f, 6, "NA,male, 2.5 ,2,no,\"metro, north\",\"12,345.67\""),
        (f, 7, "30,female,22"),
        (f, 8, "30,female,22,1,no,lakes,100,extra,more"),
        (f, 9, "-4,,n/a,,,  ,5000\r"),
        (f, 10, "99999999999,\"male\",.5,1,\"\",x,-1e-3\r\r"),
        (f, 11, "  "),
    ]
    _check_parse(spark, lines)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_python_on_upload_lines(spark, folder):
    lines = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/raw_lines.parquet").collect()]
    _check_parse(spark, lines)


def test_scan_lines_numbers_lines_across_splits(spark, scratch):
    texts = {
        "a.csv": "".join(f"line {i},x\n" for i in range(5000)),
        "b.csv": "h\n\nsecond\r\nthird",
        "c.csv": "",
    }
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = csv_source.scan_lines(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    got = {(os.path.basename(r.source_file), r.line_no): r.line for r in rows}
    expected = {}
    for name, text in texts.items():
        for i, line in enumerate(text.split("\n")[: len(text.split("\n")) - (1 if text.endswith("\n") else 0)] if text else []):
            expected[(name, i + 1)] = line
    assert got == expected


def test_land_upload_copies_lines_and_refuses_rerun(spark, scratch):
    # Made-up upload lines, one file ending each line with a carriage return.
    lines = spark.createDataFrame(
        [
            ("s3a://landing-inbox/upload_20260101_141500/a.csv", 1, "age,sex"),
            ("s3a://landing-inbox/upload_20260101_141500/a.csv", 2, ""),
            ("s3a://landing-inbox/upload_20260101_141500/a.csv", 3, "35,female\r"),
            ("s3a://landing-inbox/upload_20260101_141500/b.csv", 1, "age"),
            ("s3a://landing-inbox/upload_20251231_141500/old.csv", 1, "x"),
        ],
        "source_file string, line_no bigint, line string",
    )
    run_time = datetime(2026, 1, 2, 6, 0, 0)
    copied, summary = landing.land_upload(
        lines, "s3a://landing-inbox/upload_20260101_141500", domain.RAW_ROOT, run_time, store_root=scratch
    )
    assert summary["files"] == 2 and summary["lines"] == 4
    target = f"{scratch}/landing-raw/insurance_20260102_060000"
    # A local file system keeps hidden checksums beside the files.
    assert sorted(n for n in os.listdir(target) if not n.startswith(".")) == ["_SUCCESS", "a.csv", "b.csv"]
    back = csv_source.scan_lines(spark, [f"{target}/a.csv", f"{target}/b.csv"]).collect()
    assert sorted((os.path.basename(r.source_file), r.line_no, r.line) for r in back) == sorted(
        (r.target_file.rsplit("/", 1)[1], r.line_no, r.line) for r in copied.collect()
    )
    with pytest.raises(FileExistsError):
        landing.land_upload(lines, "s3a://landing-inbox/upload_20260101_141500", domain.RAW_ROOT, run_time, store_root=scratch)


def test_latest_complete_snapshot_skips_unmarked_folder(spark):
    entries = spark.createDataFrame(
        [
            ("s3a://landing-raw/insurance_20260101_060000/part-0.csv", 10, datetime(2026, 1, 1, 6, 1)),
            ("s3a://landing-raw/insurance_20260101_060000/_SUCCESS", 0, datetime(2026, 1, 1, 6, 2)),
            ("s3a://landing-raw/insurance_20260102_060000/part-0.csv", 10, datetime(2026, 1, 2, 6, 1)),
        ],
        "path string, size_bytes bigint, modified_at timestamp",
    )
    assert listing.latest_snapshot(entries).endswith("insurance_20260102_060000")
    assert listing.latest_snapshot(entries, complete_only=True).endswith("insurance_20260101_060000")


def test_latest_snapshot_needs_a_candidate(spark):
    empty = spark.createDataFrame(
        [("s3a://landing-raw/insurance_20260101_060000/_SUCCESS", 0, datetime(2026, 1, 1))],
        "path string, size_bytes bigint, modified_at timestamp",
    )
    with pytest.raises(FileNotFoundError):
        listing.latest_snapshot(empty)


def test_processed_snapshots_newest_folder_whole(spark, scratch):
    base = spark.range(25).select(F.col("id").alias("line_no"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    try:
        snapshots.write_snapshot(base.withColumn("v", F.lit("old")), snapshots.snapshot_folder(scratch, datetime(2026, 1, 1, 7)))
        written = snapshots.write_snapshot(base.withColumn("v", F.lit("new")), snapshots.snapshot_folder(scratch, datetime(2026, 1, 2, 7)))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert written == 25
    newest = snapshots.read_latest_snapshot(spark, scratch)
    assert newest.count() == 25 and {r.v for r in newest.collect()} == {"new"}
    os.makedirs(f"{scratch}/empty", exist_ok=True)
    with pytest.raises(FileNotFoundError):
        snapshots.latest_snapshot_folder(spark, f"{scratch}/empty")
    with pytest.raises(FileNotFoundError):
        snapshots.latest_snapshot_folder(spark, f"{scratch}/missing")


def test_warehouse_binds_by_name_and_replaces(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert sorted(wh.create_missing()) == ["dim_customers", "dim_regions", "fact_claims"]
    assert wh.create_missing() == []
    wh.overwrite("dim_regions", spark.createDataFrame([("x", 1), ("y", 2)], "region_name string, region_id bigint"))
    wh.overwrite("dim_regions", spark.createDataFrame([("z", 7)], "region_name string, region_id int"))
    rows = wh.read("dim_regions").collect()
    assert [tuple(r) for r in rows] == [(7, "z")]
    with pytest.raises(ValueError):
        wh.overwrite("dim_regions", spark.createDataFrame([(1,)], "region_id bigint"))


def _raw_rows(spark, sex_null: bool):
    rows = [
        ("s3a://landing-raw/insurance_20260101_060000/part-00000.csv", i + 1, 20 + i % 40, "female" if i % 2 else " Male",
         18.0 + i % 20, i % 4, "yes" if i % 5 == 0 else "no", ["metro", "coastal", " Metro"][i % 3], 1000.0 + 37 * i)
        for i in range(60)
    ]
    rows += [("s3a://landing-raw/insurance_20260101_060000/part-00001.csv", 1, 0, "f", 20.0, 0, "no", "metro", 10.0)]
    if sex_null:
        rows += [("s3a://landing-raw/insurance_20260101_060000/part-00001.csv", 2, 30, None, 20.0, 0, "no", "metro", 10.0)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, age int, sex string, bmi double, children int, "
                                       "smoker string, region string, charges double")


def test_transform_then_load_twice_gives_same_tables(spark, scratch):
    run_time, load_time = datetime(2026, 1, 1, 7), datetime(2026, 1, 1, 7, 30)
    folder, counts = run_transform(_raw_rows(spark, False), f"{scratch}/processed", run_time)
    assert counts == {"rows_read": 61, "rows_valid": 60, "rows_dropped": 1, "rows_written": 60}
    assert folder.endswith("transformed_20260101_070000")
    failures, report = run_load(spark, f"{scratch}/processed", f"{scratch}/warehouse", load_time)
    assert failures.count() == 0
    wh = Warehouse(spark, f"{scratch}/warehouse")
    first = {t: sorted(wh.read(t).collect()) for t in domain.WAREHOUSE_SCHEMAS}
    assert len(first["fact_claims"]) == 60 and len(first["dim_regions"]) == 2
    sections = {(r.section, r.name): r.value for r in report.collect()}
    assert sections[("row_count", "fact_claims")] == 60 and sections[("orphans", "fact_claims")] == 0
    failures, _ = run_load(spark, f"{scratch}/processed", f"{scratch}/warehouse", load_time)
    assert failures.count() == 0
    second = {t: sorted(wh.read(t).collect()) for t in domain.WAREHOUSE_SCHEMAS}
    assert first == second


def test_load_with_null_sex_writes_nothing(spark, scratch):
    run_transform(_raw_rows(spark, True), f"{scratch}/processed", datetime(2026, 1, 1, 7))
    failures, report = run_load(spark, f"{scratch}/processed", f"{scratch}/warehouse", datetime(2026, 1, 1, 7, 30))
    assert [(r.table_name, r.column_name, r.check, r.violations) for r in failures.collect()] == [
        ("dim_customers", "sex", "not_null", 1)
    ]
    assert report is None
    wh = Warehouse(spark, f"{scratch}/warehouse")
    assert all(wh.read(t).count() == 0 for t in domain.WAREHOUSE_SCHEMAS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upload_validation_counts_match_python(spark, folder):
    from policyflow.plans.transform import upload_validation_counts

    lines = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/raw_lines.parquet").collect()]
    expected: dict[str, list[int]] = {}
    for s, n, line in lines:
        row = python_parse(s, n, line)
        if row is None:
            continue
        age, bmi, smoker, region, charges = row[2], row[4], row[6], row[7], row[8]
        ok = (
            None not in (age, bmi, smoker, region, charges)
            and not math.isnan(bmi) and not math.isnan(charges)
            and 0 < age <= 120 and bmi > 0 and charges > 0
        )
        counts = expected.setdefault(s, [0, 0])
        counts[0] += 1
        counts[1] += int(ok)
    got = {r.source_file: [r.rows_read, r.rows_valid, r.rows_dropped] for r in upload_validation_counts(spark, data_dir(folder)).collect()}
    assert got == {k: [a, b, a - b] for k, (a, b) in expected.items()}


def test_load_of_five_processed_rows(spark, scratch):
    # Five processed rows as a loader receives them; derived columns are taken as given.
    cols = (
        "source_file string, line_no bigint, age int, sex string, bmi double, children int, smoker string, "
        "region string, charges double, bmi_category string, age_group string, risk_score double, "
        "charges_bucket string, ingestion_timestamp string, pipeline_version string"
    )
    f = "s3a://landing-raw/insurance_20260624_110000/part-00000.csv"
    stamp = "2026-06-24 12:00:00"
    rows = [
        (f, 1, 27, "female", 23.4, 1, "no", "harbour", 5210.0, "class-2", "young", 12.42, "mid", stamp, "1.0.0"),
        (f, 2, 27, "female", 23.4, 1, "no", "upland", 6400.0, "class-9", "other", 12.42, "mid", stamp, "1.0.0"),
        (f, 3, 45, "male", 31.0, 2, "yes", "upland", 29000.5, "class-4", "middle", 68.3, "top", stamp, "1.0.0"),
        (f, 4, 33, "male", 19.8, 0, "no", "lakeside", 3980.25, "class-1", "middle", 12.54, "mid", stamp, "1.0.0"),
        (f, 5, 62, "female", 28.1, 0, "no", "harbour", 11000.0, "class-3", "old", 20.83, "mid", stamp, "1.0.0"),
    ]
    processed_df = spark.createDataFrame(rows, cols)
    snapshots.write_snapshot(processed_df, f"{scratch}/processed/transformed_20260624_120000")
    failures, report = run_load(spark, f"{scratch}/processed", f"{scratch}/warehouse", datetime(2026, 6, 24, 12, 30))
    assert failures.count() == 0
    wh = Warehouse(spark, f"{scratch}/warehouse")
    customers = wh.read("dim_customers").orderBy("customer_id").collect()
    assert [c.customer_id for c in customers] == [1, 2, 3, 4]
    # Labels are those of each profile's first row.
    assert [(c.bmi_category, c.age_group) for c in customers] == [
        ("class-2", "young"),
        ("class-4", "middle"),
        ("class-1", "middle"),
        ("class-3", "old"),
    ]
    regions = [(r.region_id, r.region_name) for r in wh.read("dim_regions").orderBy("region_id").collect()]
    assert regions == [(1, "harbour"), (2, "upland"), (3, "lakeside")]
    fact = wh.read("fact_claims")
    assert fact.count() == 5 and fact.agg(F.min("charges")).first()[0] > 0
    sections = {(r.section, r.name): (r.value, r.policy_count) for r in report.collect()}
    assert sections[("orphans", "fact_claims")][0] == 0
    assert sections[("avg_charges", "harbour")] == (8105.0, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_upload_reads_back_as_the_same_policies(spark, scratch, folder):
    from policyflow.plans.ingest import run_ingest

    copied, summary = run_ingest(spark, data_dir(folder), store_root=scratch)
    target = summary["target"]
    landed_dir = landing.storage_path(target, scratch)
    csv_files = [os.path.join(landed_dir, n) for n in os.listdir(landed_dir) if n.endswith(".csv")]
    from_files = csv_source.scan_policy_csv(spark, csv_files).withColumn(
        "source_file", F.concat(F.lit(target + "/"), F.substring_index("source_file", "/", -1))
    )
    from_lines = csv_source.parse_policy_lines(copied.withColumnRenamed("target_file", "source_file"))
    assert from_files.count() == from_lines.count() > 0
    assert from_files.exceptAll(from_lines).count() == 0


def test_lines_survive_another_split_size(spark, scratch):
    path = os.path.join(scratch, "upload.csv")
    with open(path, "w") as file:
        file.write("".join(f"line {i}\n" for i in range(1, 5001)))
    lines = csv_source.scan_lines(spark, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert sorted((r.line_no, r.line) for r in lines.collect()) == [(i, f"line {i}") for i in range(1, 5001)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_fields_keep_control_characters(spark):
    # A made-up line whose text holds the characters used while splitting.
    line = '30,"a\u0001s,b\u0001m",21.5,0,no,x\u0001,100.5'
    row = spark.createDataFrame([("f", 2, line)], "source_file string, line_no long, line string")
    got = csv_source.parse_policy_lines(row).first()
    assert (got.sex, got.bmi, got.region, got.charges) == ("a\u0001s,b\u0001m", 21.5, "x\u0001", 100.5)
