"""Compaction of small fact files: what is rewritten, what stays, and what a
reader sees when it breaks off."""

import pytest
from pyspark.sql import functions as F

from policyflow.sources.fact_files import FactFiles
from policyflow.sources.warehouse import Warehouse


@pytest.fixture
def table(spark, scratch):
    schema = spark.createDataFrame([], "snapshot string, source_file string, line_no long, charges double").schema
    return FactFiles(Warehouse(spark, scratch, {}), "facts", schema)


def facts(spark, days, files, rows):
    """Invented facts: ``rows`` in each of ``files`` files a day, hard to compress."""
    place = spark.range(days * files * rows)
    return place.select(
        F.concat(F.lit("s/"), F.expr(f"id div {files * rows}")).alias("snapshot"),
        F.concat(F.lit("s/"), F.expr(f"id div {files * rows}"), F.lit("/"), F.expr(f"id div {rows}")).alias("source_file"),
        F.expr(f"id % {rows}").alias("line_no"),
        F.rand(1).alias("charges"),
    )


def listed(table):
    return {row.path: row for row in table.files().collect()}


def test_small_files_become_large_ones(spark, table):
    table.add(facts(spark, 2, 9, 500))
    table.add(facts(spark, 1, 1, 20_000).withColumn("snapshot", F.lit("s/0")))
    before, content = listed(table), sorted(map(tuple, table.read().collect()))
    assert len(before) == 19
    large = {path for path, row in before.items() if row.size_bytes >= 10_000}
    assert len(large) == 1
    assert table.compact(20_000) >= 18
    after = listed(table)
    assert large < set(after) and len(after) < 12
    for snapshot in ("s/0", "s/1"):
        assert sum(row.size_bytes < 10_000 for row in after.values() if row.snapshot == snapshot) <= 1
    for path, row in after.items():
        assert {r.snapshot for r in spark.read.parquet(path).select("snapshot").distinct().collect()} == {row.snapshot}
    assert sorted(map(tuple, table.read().collect())) == content
    assert table.compact(20_000) == 0
    assert listed(table) == after


def test_nothing_changes_when_it_breaks_off(spark, table, monkeypatch):
    assert table.compact() == 0
    assert table.read().collect() == []
    table.add(facts(spark, 1, 4, 10))
    before = listed(table)

    def broken(files):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch:
        patch.setattr(table, "_publish", broken)
        with pytest.raises(OSError, match="gone"):
            table.compact()
    assert listed(table) == before
    assert table.read().count() == 40
    assert table.compact() == 4
    assert table.read().count() == 40


def test_compaction_copies_files_whole(spark, table, monkeypatch):
    table.add(facts(spark, 2, 5, 40))
    content = sorted(map(tuple, table.read().collect()))

    def sent(*columns):
        raise AssertionError("facts were sent to other tasks")

    with monkeypatch.context() as patch:
        patch.setattr(type(table.read()), "repartition", sent)
        assert table.compact() == 10
    assert len(listed(table)) == 2
    assert sorted(map(tuple, table.read().collect())) == content
