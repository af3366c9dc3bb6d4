"""Banding of numeric columns into labelled, half-open ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from policyflow import domain


def band(col: str | Column, edges: Sequence[tuple[float, str]], top_label: str) -> Column:
    """Label ``col`` with the first band whose upper edge it is below.

    ``edges`` lists (upper edge, label) in ascending order; each band is closed
    below and open above, and ``top_label`` takes every value at or above the
    last edge. A null or NaN value satisfies no comparison, so it falls into the
    top band.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for upper, label in edges:
        expr = F.when(c < upper, label) if expr is None else expr.when(c < upper, label)
    return F.lit(top_label) if expr is None else expr.otherwise(top_label)


def bmi_category(col: str | Column = "bmi") -> Column:
    """BMI class: <18.5 underweight, <25 normal, <30 overweight, else obese."""
    return band(col, domain.BMI_BANDS, domain.BMI_TOP_LABEL)


def age_group(col: str | Column = "age") -> Column:
    """Age group: <25 'young adult', <40 adult, <60 middle_aged, else senior."""
    return band(col, domain.AGE_BANDS, domain.AGE_TOP_LABEL)


def charges_bucket(col: str | Column = "charges") -> Column:
    """Premium tier: <5000 low, <15000 medium, <30000 high, else very_high."""
    return band(col, domain.CHARGES_BANDS, domain.CHARGES_TOP_LABEL)
