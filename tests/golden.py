"""A small hand-worked case: eight roster rows, six stores, 27 recap rows.

Run date 2024-03-10, so the window is 3-10 March.  Every row exercises one
rule of the report (thresholds, NULL counts, duplicates, renamed slugs,
invalid dates, missing ids and cohorts).
"""

import datetime as dt

from cohortlens.sources.schemas import DAILY_SALES, ROSTER, STORES

AS_OF = dt.date(2024, 3, 10)

ROSTER_ROWS = [
    # period, store_id, url_id, payment_date, onboard_date, product_count
    ("2024-01", 1, "a", "2024-01", "15/01/2024", 10),
    ("2024-01", 2, "b", "2024-01", "3/2/2024", 5),
    ("2024-01", 3, "c", "2024-01", None, 6),
    ("2024-01", None, "e", "2024-01", "31/02/2024", None),
    ("2024-02", 4, "d", "2024-02", "20/01/2024", 7),
    ("2024-02", 6, "f", "2024-02", "10/02/2024", 0),
    ("2024-02", 7, "g", None, None, 9),
    ("2024-02", 1, "a", "2024-03", None, 8),
    (None, None, None, None, None, None),
]

STORE_ROWS = [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (6, "f2"), (9, "z")]


def _sales_rows():
    def day(d):
        return dt.date(2024, 3, d)

    rows = []
    rows += [(1, day(d), 9, 1) for d in range(3, 10)]
    rows += [(1, day(10), 10, 1), (1, day(2), 100, 1), (1, day(11), 100, 1)]
    rows += [(2, day(d), 20, 1) for d in range(3, 7)]
    rows += [(2, day(7), 8, 1), (2, day(8), 50, 0)]
    rows += [(3, day(d), 9, 1) for d in range(6, 11)]
    rows += [(4, day(3), 5, 1), (4, day(3), 6, 1), (4, day(4), None, 1)]
    rows += [(6, day(5), 30, 1), (7, day(5), 30, 1), (9, day(5), 40, 1)]
    return rows


def roster(spark):
    full = [(p, None, None, s, None, u, pd, None, None, None, n, o) for p, s, u, pd, o, n in ROSTER_ROWS]
    return spark.createDataFrame(full, ROSTER)


def stores(spark):
    return spark.createDataFrame([(i, u, f"store {i}", dt.datetime(2023, 1, 1), False) for i, u in STORE_ROWS], STORES)


def daily_sales(spark):
    ts = dt.datetime(2024, 3, 12, 1, 0)
    rows = [(s, None, d, paid, n, None, ts) for s, d, n, paid in _sales_rows()]
    return spark.createDataFrame(rows, DAILY_SALES)


# Expected report: cohort -> metric values in report column order after
# collection_date and cohort.
EXPECTED_REPORT = {
    "2024-01": (4, 3, 2, 1, 1, 1, 1, 2, 1, 2, 2, 0, 50.0, 50.0),
    "2024-02": (2, None, 2, 1, None, None, None, None, 2, 1, 1, None, 100.0, None),
    "2024-03": (1, None, None, None, None, 1, None, 1, None, 1, None, None, None, 100.0),
}

EXPECTED_STATUS = {
    "a": (0, 9.12, "Active"),
    "b": (4, 11.0, "Non active"),
    "c": (3, 5.62, "Active"),
    "d": (9, 1.22, "Non active"),
    "e": (8, 0.0, "Non active"),
    "f": (8, 0.0, "Non active"),
    "g": (8, 0.0, "Non active"),
}

EXPECTED_MATRIX = {
    "a": (9, 9, 9, 9, 9, 9, 9, 10),
    "b": (20, 20, 20, 20, 8, 0, 0, 0),
    "c": (0, 0, 0, 9, 9, 9, 9, 9),
    "d": (11, 0, 0, 0, 0, 0, 0, 0),
    "e": (0,) * 8,
    "f": (0,) * 8,
    "g": (0,) * 8,
}
