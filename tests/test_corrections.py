"""Late files: what is added, what is restated, and that a repeated run adds nothing."""

from datetime import datetime

from policyflow.plans.corrections import correct_late_files, late_files
from policyflow.sources.fact_files import FactFiles
from policyflow.sources.warehouse import Warehouse

DAY = "s3a://landing-raw/insurance_20260302_060000"
# Invented facts: a file in time, one that is late, and one in a folder without a time.
FACTS = [
    (DAY, f"{DAY}/a.csv", 1, "north", 100.0),
    (DAY, f"{DAY}/a.csv", 2, "north", 200.0),
    (DAY, f"{DAY}/b.csv", 1, "north", 600.0),
    (DAY, f"{DAY}/b.csv", 1, "south", 50.0),
    ("by-hand", "by-hand/c.csv", 1, "north", 70.0),
]
FILES = [
    (f"{DAY}/a.csv", datetime(2026, 3, 2, 6, 1)),
    (f"{DAY}/b.csv", datetime(2026, 3, 2, 9, 0)),
    (f"{DAY}/b.csv", datetime(2026, 3, 2, 9, 0)),
    ("by-hand/c.csv", datetime(2026, 3, 9)),
]
REPORT = [
    ("by-hand", "north", 1, 70.0, 0, 1, 70.0),
    (DAY, "north", 2, 150.0, 1, 3, 300.0),
    (DAY, "south", 0, None, 1, 1, 50.0),
]


def test_late_files_are_added_once(spark, scratch):
    facts = spark.createDataFrame(FACTS, "snapshot string, source_file string, line_no long, region_name string, charges double")
    late = late_files(spark.createDataFrame(FILES, "path string, modified_at timestamp"))
    assert [r.source_file for r in late.collect()] == [f"{DAY}/b.csv"]
    stored = FactFiles(Warehouse(spark, scratch, {}), "facts", facts.schema)
    assert sorted(map(tuple, correct_late_files(stored, facts, late).collect())) == sorted(REPORT)
    files = {r.path for r in stored.files().collect()}
    again = correct_late_files(stored, facts, late).collect()
    assert {(r.snapshot, r.region_name): (r.late_count, r.policy_count) for r in again} == {
        (snapshot, region): (0, count) for snapshot, region, _, _, _, count, _ in REPORT
    }
    assert {r.path for r in stored.files().collect()} == files
