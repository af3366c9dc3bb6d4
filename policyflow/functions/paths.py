"""Object path helpers: folders, file names and folder name stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policyflow import domain


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def folder_of(path: str | Column) -> Column:
    """The path up to, not including, its last '/'."""
    p = _c(path)
    return p.substr(F.lit(1), F.length(p) - F.length(F.substring_index(p, "/", -1)) - F.lit(1))


def file_name_of(path: str | Column) -> Column:
    """The text after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


def folder_name_of(path: str | Column) -> Column:
    """Last name part of the folder holding ``path``."""
    return F.substring_index(folder_of(path), "/", -1)


def stamp_after(name: str | Column, prefix: str) -> Column:
    """Text after ``prefix`` in a folder name, or null if it does not start with it."""
    n = _c(name)
    return F.when(n.startswith(prefix), F.substring(n, len(prefix) + 1, 1 << 30))


def valid_stamp(stamp: str | Column) -> Column:
    """True when ``stamp`` is exactly yyyyMMdd_HHmmss naming a real date and time."""
    s = _c(stamp)
    return F.coalesce(
        s.rlike(domain.FOLDER_STAMP_PATTERN)
        & F.try_to_timestamp(s, F.lit(domain.FOLDER_STAMP_FORMAT)).isNotNull(),
        F.lit(False),
    )


def folder_stamp_time(stamp: str | Column) -> Column:
    """The stamp read as a UTC time, or null if it is not a valid stamp."""
    s = _c(stamp)
    utc = F.try_to_timestamp(F.concat(s, F.lit("+0000")), F.lit(domain.FOLDER_STAMP_FORMAT + "Z"))
    return F.when(valid_stamp(s), utc)
