"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with ties to even, on the scaled value.

    The value is scaled by ``10**digits``, rounded to the nearest integer with
    ties to even, and scaled back, so 9.125 gives 9.12 and 5.625 gives 5.62.
    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion of the double; ``rint`` on the scaled double matches the way the
    report has always been rounded.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
