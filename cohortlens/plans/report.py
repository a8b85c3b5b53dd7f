"""The cohort report as one lazy plan: roster -> activity -> summary -> report.

``build_report`` wires the operators together without running anything; the
jobs in ``cohortlens.plans.jobs`` decide what is written and where.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortlens.config import DEFAULT_OPTIONS, ReportOptions
from cohortlens.operators import activity, cohort, roster


@dataclass(frozen=True)
class ReportPlan:
    """Lazy DataFrames of one report run."""

    as_of: dt.date
    options: ReportOptions
    prepared: DataFrame
    paid: DataFrame
    stats: DataFrame

    @property
    def spine(self) -> DataFrame:
        return activity.date_spine(self.prepared, self.as_of, self.options)

    @property
    def daily_activity(self) -> DataFrame:
        return activity.daily_activity(self.spine, self.paid, self.options)

    @property
    def activity_matrix(self) -> DataFrame:
        return activity.activity_matrix(self.stats)

    @property
    def activity_status(self) -> DataFrame:
        return activity.activity_status(self.stats)

    @property
    def merchant_summary(self) -> DataFrame:
        return activity.merchant_summary(self.prepared, self.stats, self.options)

    def cohort_report(self, summary: DataFrame | None = None) -> DataFrame:
        s = self.merchant_summary if summary is None else summary
        return cohort.cohort_report(s, self.as_of, self.options)


def prepare(raw_roster: DataFrame, options: ReportOptions = DEFAULT_OPTIONS, latest_only: bool = False) -> DataFrame:
    """Prepared roster; with ``latest_only`` restricted to the latest load period first."""
    prepared = roster.prepare_roster(raw_roster, monthly_cohorts=options.monthly_cohorts)
    return roster.latest_period(prepared) if latest_only else prepared


def build_report(
    raw_roster: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    as_of: dt.date,
    options: ReportOptions = DEFAULT_OPTIONS,
    latest_only: bool = False,
    prepared: DataFrame | None = None,
    paid: DataFrame | None = None,
) -> ReportPlan:
    """Wire the report's operators for one run date.

    ``prepared`` and ``paid`` may be given as snapshots of the prepared
    roster and the paid window sales; otherwise they are derived lazily.
    """
    if prepared is None:
        prepared = prepare(raw_roster, options, latest_only)
    if paid is None:
        paid = activity.paid_sales(sales, stores, prepared, as_of, options)
    stats = activity.activity_stats(prepared, paid, as_of, options)
    return ReportPlan(as_of, options, prepared, paid, stats)
