"""Integrity checks and data-quality expectations, returned as DataFrames.

Warehouse constraints (not null, unique, foreign key) are plain queries that
run before a load writes anything. Each result row names the table and column
checked and the number of violations.

Foreign keys are checked on the distinct key values of the fact table with
their counts, so a customer holding a third of all facts is one row in the
anti-join rather than a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("violations", T.LongType()),
    ]
)


def _stack(df_one_row: DataFrame, labels: Sequence[tuple[str, str]], prefix: str = "v") -> DataFrame:
    """Turn a one-row frame of counts v0..vn into (table_name, column_name, violations) rows."""
    parts = ", ".join(f"'{t}', '{c}', {prefix}{i}" for i, (t, c) in enumerate(labels))
    return df_one_row.selectExpr(f"stack({len(labels)}, {parts}) AS (table_name, column_name, violations)").select(
        "table_name", "column_name", F.col("violations").cast("bigint")
    )


def null_counts(table_name: str, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with a null in each column (NaN is not null), one pass over ``df``."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"v{i}") for i, c in enumerate(columns)])
    return _stack(counts, [(table_name, c) for c in columns])


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count of every column of every table, zero counts included."""
    parts = [null_counts(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_values(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Number of distinct non-null values of ``column`` that occur more than once."""
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("v0"))
    )
    return _stack(repeated, [(table_name, column)])


def check_unique_keys(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Repeated values per (table, column) in ``keys``."""
    parts = [repeated_values(t, tables[t], c) for t, c in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_references(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Facts whose ``fk`` is null or absent from ``dim``, as a one-row count ``v0``."""
    dim_key = dim_key or fk
    per_key = fact.groupBy(fk).agg(F.count(F.lit(1)).alias("_facts"))
    missing = per_key.join(dim.select(F.col(dim_key).alias(fk)).distinct(), fk, "left_anti")
    return missing.agg(F.coalesce(F.sum("_facts"), F.lit(0)).alias("v0"))


def check_foreign_keys(
    fact_name: str, fact: DataFrame, references: Sequence[tuple[str, DataFrame]]
) -> DataFrame:
    """Violations per foreign key column; ``references`` is [(fk column, dimension)]."""
    parts = [_stack(missing_references(fact, fk, dim), [(fact_name, fk)]) for fk, dim in references]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_rows(
    table_name: str, column_name: str, rows: DataFrame, dim: DataFrame, keys: Mapping[str, str]
) -> DataFrame:
    """One check row: how many ``rows`` find no row in ``dim`` by their natural key.

    ``keys`` maps columns of ``rows`` to those of ``dim``; nulls are equal. Rows
    are counted for each key first, so that a frequent key is one row of the join.
    """
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).alias("r")
    match = " AND ".join(f"r.{a} <=> d.{b}" for a, b in keys.items())
    missing = counted.join(dim.alias("d"), F.expr(match), "left_anti")
    return _stack(missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("v0")), [(table_name, column_name)])


def orphan_fact_count(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: facts whose customer_id is null or not in the customer dimension."""
    return missing_references(fact, "customer_id", customers).select(F.col("v0").cast("bigint").alias("orphans"))


def constraint_failures(
    tables: Mapping[str, DataFrame],
    unique_keys: Sequence[tuple[str, str]],
    foreign_keys: Sequence[tuple[str, str]],
    fact_name: str = "fact_claims",
) -> DataFrame:
    """All failed checks as (table_name, column_name, check, violations > 0).

    ``foreign_keys`` is [(fact column, dimension table)]; a dimension's key
    column has the same name as the fact column.
    """
    not_null = check_not_null(tables).withColumn("check", F.lit("not_null"))
    unique = check_unique_keys(tables, unique_keys).withColumn("check", F.lit("unique"))
    fks = check_foreign_keys(
        fact_name, tables[fact_name], [(fk, tables[dim]) for fk, dim in foreign_keys]
    ).withColumn("check", F.lit("foreign_key"))
    return (
        not_null.unionByName(unique)
        .unionByName(fks)
        .where(F.col("violations") > 0)
        .select("table_name", "column_name", "check", "violations")
    )


# Data-quality expectations over raw rows.

def expect_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: row_count, null_count (NaN and blank text are not null), passed."""
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"v{i}") for i, c in enumerate(columns)],
    )
    parts = ", ".join(f"'{c}', v{i}" for i, c in enumerate(columns))
    return agg.selectExpr(
        "n AS row_count", f"stack({len(columns)}, {parts}) AS (column_name, null_count)"
    ).select(
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        (F.col("null_count") == 0).alias("passed"),
    )


def expect_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: null_count, violations (non-null values that are NaN or <= 0), passed."""
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        bad = col.isNotNull() & (F.isnan(col) | (col <= 0))
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"), F.count_if(bad).alias(f"v{i}")]
    parts = ", ".join(f"'{c}', n{i}, v{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(
        f"stack({len(columns)}, {parts}) AS (column_name, null_count, violations)"
    ).select(
        "column_name",
        F.col("null_count").cast("bigint"),
        F.col("violations").cast("bigint"),
        (F.col("violations") == 0).alias("passed"),
    )


def expect_no_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: row_count, distinct_count of ``columns`` (nulls equal, NaN equal),
    duplicate_rows and passed."""
    per_record = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_record.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_count"),
    ).select(
        "row_count",
        "distinct_count",
        (F.col("row_count") - F.col("distinct_count")).alias("duplicate_rows"),
        (F.col("row_count") == F.col("distinct_count")).alias("passed"),
    )


def expect_ratio_between(
    df: DataFrame, numerator: str, denominator: str, low: float, high: float
) -> DataFrame:
    """One row: row_count, null_count, violations and passed.

    A ratio is missing when a side is null or NaN, the denominator is 0 or both
    sides are infinite; missing ratios are no violations. Both bounds are allowed.
    """
    quotient = F.try_divide(F.col(numerator), F.col(denominator))
    ratio = F.when(~F.isnan(quotient), quotient)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(ratio.isNull()).cast("bigint").alias("null_count"),
        F.count_if(~ratio.between(low, high)).cast("bigint").alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)
