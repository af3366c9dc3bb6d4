"""Policy lineage against pairing row by row, and on rows worked out by hand."""

import math
from collections import defaultdict, deque

import pytest

from helpers import data_dir
from policyflow import domain
from policyflow.operators.keys import with_positions
from policyflow.operators.lineage import policy_lineage
from policyflow.operators.ranking import with_place
from policyflow.plans import lineage
from policyflow.sources.tables import policy_rows

SCHEMA = "source_file string, line_no long, age int, sex string, bmi double, children int, smoker string, region string, charges double"


def comparable(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def charges_order(row):
    charges = row["charges"]
    number = -math.inf if charges is None else math.inf if math.isnan(charges) else charges
    return (charges is not None, charges is not None and math.isnan(charges), number, row["source_file"], row["line_no"])


def plain_lineage(rows):
    """Each row's partner and first row, one pair of days and one round at a time."""
    days = defaultdict(list)
    for row in rows:
        days[row["source_file"].rsplit("/", 1)[0]].append(row)
    names = sorted(days)
    values = domain.VALUE_COLUMNS
    rounds = [[], *[[c] for c in values], *[["charges", c] for c in values[:-1]]]
    found = {(r["source_file"], r["line_no"]): (None, (r["source_file"], r["line_no"])) for r in rows}
    for before, after in zip(names, names[1:], strict=False):
        old, new = (sorted(days[name], key=charges_order) for name in (before, after))
        for overlooked in rounds:
            kept = [c for c in values if c not in overlooked]
            waiting = defaultdict(deque)
            for row in old:
                waiting[tuple(comparable(row[c]) for c in kept)].append(row)
            unpaired, taken = [], set()
            for row in new:
                queue = waiting[tuple(comparable(row[c]) for c in kept)]
                if queue:
                    partner = queue.popleft()
                    key = (partner["source_file"], partner["line_no"])
                    taken.add(key)
                    found[row["source_file"], row["line_no"]] = (key, found[key][1])
                else:
                    unpaired.append(row)
            new = unpaired
            old = [row for row in old if (row["source_file"], row["line_no"]) not in taken]
    return found


def as_found(df):
    return {
        (r.source_file, r.line_no): (None if r.previous_file is None else (r.previous_file, r.previous_line), (r.policy_file, r.policy_line))
        for r in df.collect()
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_pairing_row_by_row(spark, folder):
    path = data_dir(folder)
    got = lineage.policy_lineage(spark, path)
    assert got.columns == ["source_file", "line_no", "previous_file", "previous_line", "policy_file", "policy_line"]
    assert as_found(got) == plain_lineage([r.asDict() for r in policy_rows(spark, path).collect()])


def test_large_groups_and_changes(spark):
    # Invented rows: one record in a third of them, the others change by and by.
    rows = []
    for day in range(5):
        for line in range(12):
            record = (35, "f", 25.0, 0, "no", "metro", 900.0) if line < 4 + day % 2 else (20 + line + (day > 2), "m", float("nan"), None, "no", "x", 100.0 * line + day)
            rows.append((f"s/{day}/{line % 3}.csv", line, *record))
    df = spark.createDataFrame(rows, SCHEMA)
    expected = plain_lineage([r.asDict() for r in df.collect()])
    assert as_found(policy_lineage(df, most=3)) == expected
    assert as_found(policy_lineage(df)) == expected


def test_by_hand(spark):
    rows = [
        ("d/1/a", 1, 30, "f", 22.0, 0, "no", "metro", 500.0),
        ("d/2/a", 1, 31, "f", 22.0, 0, "no", "metro", 500.0),  # a birthday
        ("d/2/a", 2, 50, "m", 28.0, 1, "no", "metro", 700.0),  # new
        ("d/3/a", 9, 31, "f", 23.0, 0, "no", "metro", 510.0),  # two values changed, one of them the premium
        ("d/3/a", 7, 51, "m", 29.0, 1, "no", "metro", 700.0),  # two others changed: another policy
    ]
    got = as_found(policy_lineage(spark.createDataFrame(rows, SCHEMA)))
    first = ("d/1/a", 1)
    assert got == {
        first: (None, first),
        ("d/2/a", 1): (first, first),
        ("d/2/a", 2): (None, ("d/2/a", 2)),
        ("d/3/a", 9): (("d/2/a", 1), first),
        ("d/3/a", 7): (None, ("d/3/a", 7)),
    }
    assert as_found(policy_lineage(spark.createDataFrame([], SCHEMA))) == {}


def test_places_in_groups(spark):
    rows = [(None if i % 3 else 1.5, i) for i in range(40)] + [(float("nan"), i) for i in range(5)]
    df = spark.createDataFrame(rows, "key double, at int")
    for most in (3, 10, 100):
        places = defaultdict(list)
        for r in sorted(with_place(df, ["key"], ["at"], "place", most).collect(), key=lambda r: r["at"]):
            places[comparable(r["key"])].append(r["place"])
        assert all(found == list(range(len(found))) for found in places.values())
        assert sorted(map(len, places.values())) == [5, 14, 26]


def test_file_numbers_are_kept(spark, scratch):
    path = f"{scratch}/rows"
    spark.createDataFrame([("d/2/a", 1), ("d/1/b", 2), ("d/1/b", 3)], "source_file string, line_no long").write.parquet(path)
    positioned, ranks = with_positions(spark.read.parquet(path))
    # Names come back from the small table of files, without reading all rows again.
    assert not any(path in file for file in ranks.inputFiles())
    assert {(r.source_file, r._file_rank) for r in ranks.collect()} == {("d/1/b", 1), ("d/2/a", 2)}
    assert [r._pos & 0xFFFFFFFF for r in positioned.orderBy("_pos").collect()] == [2, 3, 1]
