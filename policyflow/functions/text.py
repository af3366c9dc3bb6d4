"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(col: str | Column) -> Column:
    """Strip ASCII spaces (U+0020 only) at both ends, then lower-case.

    Spark's ``trim`` removes only the space character, so tabs and no-break
    spaces stay; ``lower`` follows Unicode case rules. The result is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
