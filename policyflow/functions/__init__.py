"""Column expressions built from Spark's built-in functions (all JVM-side)."""

from policyflow.functions.bands import age_group, band, bmi_category, charges_bucket
from policyflow.functions.paths import file_name_of, folder_name_of, folder_of, folder_stamp_time
from policyflow.functions.risk import risk_score
from policyflow.functions.text import normalized

__all__ = [
    "age_group",
    "band",
    "bmi_category",
    "charges_bucket",
    "file_name_of",
    "folder_name_of",
    "folder_of",
    "folder_stamp_time",
    "normalized",
    "risk_score",
]
