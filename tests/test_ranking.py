"""Global ranks against a plain sort, with repeated keys and no rows."""

from policyflow.operators.ranking import with_rank


def test_ranks_follow_the_sort_order(spark):
    rows = [(i % 7, (i * 37) % 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(13)
    got = with_rank(df, ["g", "v"], "rank", "total").orderBy("rank").collect()
    assert [(r.g, r.v) for r in got] == sorted(rows)
    assert [r["rank"] for r in got] == list(range(1000))
    assert {r.total for r in got} == {1000}


def test_no_rows(spark):
    assert with_rank(spark.createDataFrame([], "v int"), ["v"], "rank").collect() == []
