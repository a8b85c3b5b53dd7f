"""Date parsing rules of the onboarding sheet.

People type dates into the sheet by hand, so parsing is strict: a value is a
date only if the whole text has the expected shape and names a real calendar
day.  Anything else becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates: 1-2 digit day, 1-2 digit month, 4-digit year, nothing else.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MONTH_SHAPE = r"^[0-9]{4}-[0-9]{2}$"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(text: Column | str) -> Column:
    """``d/M/yyyy`` text to a date; NULL unless the whole text is a real day.

    '3/2/2024' and '03/02/2024' are both 3 February 2024, while
    '31/02/2024', '2024-01-15', ' 5/1/2024', '5/1/24' and words are NULL.
    """
    t = _col(text)
    return F.when(t.rlike(DAY_FIRST_SHAPE), F.try_to_date(t, "d/M/yyyy"))


def month_label(day: Column | str) -> Column:
    """``yyyy-MM`` label of a date, NULL stays NULL."""
    return F.date_format(_col(day), "yyyy-MM")


def cohort_month(text: Column | str) -> Column:
    """Calendar month of a payment date typed as ``yyyy-MM`` or ``yyyy-MM-dd``.

    Surrounding spaces are ignored; any other text, or an impossible month or
    day, gives NULL.
    """
    t = F.trim(_col(text))
    as_month = F.when(t.rlike(MONTH_SHAPE), F.try_to_date(t, "yyyy-MM"))
    as_day = F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))
    return month_label(F.coalesce(as_month, as_day))


def is_month_label(text: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM`` with a month from 01 to 12."""
    t = _col(text)
    return F.coalesce(
        t.rlike(MONTH_SHAPE) & F.try_to_date(t, "yyyy-MM").isNotNull(),
        F.lit(False),
    )
