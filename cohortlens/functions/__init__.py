"""Column expressions shared by the operators."""

from cohortlens.functions.aggregates import guarded_distinct
from cohortlens.functions.dates import (
    cohort_month,
    month_label,
    parse_day_first,
)
from cohortlens.functions.numeric import round_half_even

__all__ = [
    "cohort_month",
    "guarded_distinct",
    "month_label",
    "parse_day_first",
    "round_half_even",
]
