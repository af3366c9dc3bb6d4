"""Composite underwriting risk score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policyflow import domain
from policyflow.functions.text import normalized


def risk_score(
    bmi: str | Column = "bmi",
    smoker: str | Column = "smoker",
    age: str | Column = "age",
    normalize_smoker: bool = True,
) -> Column:
    """``round(bmi*0.3 + (50 if smoker == 'yes' else 0) + age*0.2, 2)``.

    The additions run in that order in double arithmetic and ``round`` is
    half-up. Only the exact normalised text 'yes' scores; a null smoker adds 0.
    Null age or bmi gives null; NaN and infinities pass through ``round``.
    """
    b = F.col(bmi) if isinstance(bmi, str) else bmi
    s = F.col(smoker) if isinstance(smoker, str) else smoker
    a = F.col(age) if isinstance(age, str) else age
    if normalize_smoker:
        s = normalized(s)
    points = F.when(s == domain.SMOKER_YES, F.lit(domain.RISK_SMOKER_POINTS)).otherwise(F.lit(0))
    raw = (b * F.lit(domain.RISK_BMI_WEIGHT) + points) + a * F.lit(domain.RISK_AGE_WEIGHT)
    return F.round(raw, domain.RISK_DECIMALS)
