"""Parameters of the cohort job.

Thresholds and window length default to the values the daily job has always
used; the four correction switches default to off so that reports stay
comparable with the existing report history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ReportOptions:
    """Tunable rules of the activity classification and the cohort report.

    lookback_days: the window runs from ``as_of - lookback_days`` to ``as_of``
        inclusive, i.e. ``lookback_days + 1`` days (8 by default).
    low_sales_max: a day with at most this many paid transactions is a
        low-sales day.
    inactive_min_low_days: a merchant with at least this many low-sales days
        is 'Non active'.
    product_active_min: a merchant with more than this many products is
        'Active' by product.
    empty_as_zero: a report metric with no matching merchant is 0 instead of
        NULL.
    count_by_slug: count every merchant metric by slug; by default late
        onboarding, active, non active and not found count store ids.
    sum_duplicate_days: sum several paid rows of one merchant-day before
        flagging and averaging; by default each row is its own day entry.
    monthly_cohorts: parse the payment date into a ``yyyy-MM`` month instead
        of using the typed text verbatim.
    """

    lookback_days: int = 7
    low_sales_max: int = 8
    inactive_min_low_days: int = 4
    product_active_min: int = 5
    empty_as_zero: bool = False
    count_by_slug: bool = False
    sum_duplicate_days: bool = False
    monthly_cohorts: bool = False

    def window(self, as_of: dt.date) -> tuple[dt.date, dt.date]:
        """First and last day of the activity window ending on ``as_of``."""
        return as_of - dt.timedelta(days=self.lookback_days), as_of

    def window_days(self, as_of: dt.date) -> list[dt.date]:
        start, _ = self.window(as_of)
        return [start + dt.timedelta(days=i) for i in range(self.lookback_days + 1)]

    def corrected(self) -> "ReportOptions":
        """All four corrections switched on."""
        return replace(
            self,
            empty_as_zero=True,
            count_by_slug=True,
            sum_duplicate_days=True,
            monthly_cohorts=True,
        )


DEFAULT_OPTIONS = ReportOptions()
