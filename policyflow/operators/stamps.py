"""Parsing of text time stamps into zone-less timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow import domain


def parse_stamp(text: Column, fmt: str = domain.STAMP_TEXT_FORMAT) -> Column:
    """``text`` as a zone-less timestamp with the same wall time.

    Text that does not parse fails the query (with ANSI mode on, Spark raises
    while parsing; otherwise the null result raises an error naming the value);
    null stays null. The result does not depend on the session time zone.
    """
    parsed = F.to_timestamp_ntz(text, F.lit(fmt))
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable time stamp: "), text)),
    ).otherwise(parsed)


def parse_timestamps(processed: DataFrame, column: str = "ingestion_timestamp", to: str = "ingestion_ts") -> DataFrame:
    """Replace the text stamp ``column`` by the timestamp column ``to``."""
    return processed.withColumn(to, parse_stamp(F.col(column))).drop(column)


def ntz_literal(value: datetime) -> Column:
    """A zone-less timestamp literal with ``value``'s wall time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
