"""Aggregate expressions of the cohort report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_distinct(key: str, predicate: str, empty_as_zero: bool = False) -> Column:
    """Distinct non-null ``key`` values among the group's rows matching ``predicate``.

    ``predicate`` is a SQL boolean expression over the group's columns.
    When no row of the group matches, the metric is NULL (a missing value in
    the report), or 0 with ``empty_as_zero``; when rows match but all their
    keys are NULL, it is 0.

    The count is written as ``count(DISTINCT key) FILTER (WHERE ...)``:
    Spark groups distinct aggregates by their key and carries the filters
    along, so all metrics over one key share one expansion of the input
    instead of one per metric.
    """
    matched = F.expr(f"count(DISTINCT {key}) FILTER (WHERE {predicate})")
    if empty_as_zero:
        return matched
    return F.when(F.expr(f"count_if({predicate}) > 0"), matched)
