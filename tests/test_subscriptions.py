"""Subscriptions, onboarding and merchant tables on hand-worked rows."""

import datetime as dt
import os
import tempfile

from cohortlens.operators import recap, subscriptions
from cohortlens.operators.merchant_master import merchant_master
from cohortlens.operators.onboarding_effect import merchants_to_compare, onboarding_effect
from cohortlens.operators.roster_repair import repaired_roster
from cohortlens.plans.report import prepare
from cohortlens.sources.schemas import CHANNELS, DAILY_SALES, PAYMENTS, ROSTER, STORES
from cohortlens.config import ReportOptions
from cohortlens.streaming import jobs
from cohortlens.streaming.io import read_stream

NOON = dt.datetime(2024, 1, 1, 12)


def day(text):
    return text and dt.date.fromisoformat(text)


def payments(spark, *rows):
    """Rows of invoice id, store, plan, amount, day and optionally channel; invoice numbers follow the ids."""
    full = [(i, f"INV{i}", store, None, plan, amount, day(paid), NOON, *(channel or [None])) for i, store, plan, amount, paid, *channel in rows]
    return spark.createDataFrame(full, PAYMENTS)


def sales(spark, *rows):
    """Paid recap rows of store, day, count and optionally hours until the recap."""
    full = [(store, None, day(on), 1, count, None, NOON + dt.timedelta(hours=(later or [0])[0])) for store, on, count, *later in rows]
    return spark.createDataFrame(full, DAILY_SALES)


def roster(spark, *rows):
    names = [f.name for f in ROSTER.fields]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], ROSTER)


def collected(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_unbilled_trading(spark):
    paid = payments(
        spark,
        (1, 1, "LITE-M", 10, "2024-01-31"), (1, 1, "LITE-M", 10, "2024-01-31"),  # ends on 29 February
        (2, 1, "PRO-Y", 10, "2022-03-10"), (3, 1, "GIFT", 0, "2022-03-01"),
        (4, 2, "PRO-M", 10, None), (5, None, "PRO-Y", 10, "2023-01-01"), (6, 4, "PRO-M", 10, "2024-01-01"),
    )
    trade = sales(
        spark,
        (1, "2022-02-28", 1), (1, "2022-03-05", 2), (1, "2022-03-10", 4), (1, "2023-03-09", 8), (1, "2023-03-10", 16),
        (1, "2024-02-28", 32), (1, "2024-02-29", 64), (1, "2024-03-01", 0), (2, "2024-01-01", 5), (4, "2024-01-02", -1),
    )
    assert collected(subscriptions.unbilled_trading(recap.current_paid_rows(trade), paid)) == [
        (1, 3, 3, 1, day("2022-03-05"), 82), (2, 0, 0, 1, None, 0),
    ]


def test_mrr_movements(spark):
    moves = subscriptions.mrr_movements(
        payments(
            spark,
            (1, 1, "A-M", 100, "2024-01-05"), (2, 1, "A-M", 130, "2024-02-05"), (3, 1, "A-M", 90, "2024-03-31"), (4, 1, "A-M", 90, "2024-05-01"),
            (5, 2, "B-Y", 100, "2023-12-31"), (6, 2, "B-Y", 100, "2023-12-31"), (7, None, "A-M", 7, "2025-01-01"), (8, 3, "GIFT", 7, "2020-01-01"),
        )
    )
    yearly = 200 / 12
    expected = {
        "2023-12": (yearly, 0, 0, 0, 0, yearly), "2024-01": (100, 0, 0, 0, 0, 100 + yearly), "2024-02": (0, 0, 30, 0, 0, 130 + yearly),
        "2024-03": (0, 0, 0, 40, 0, 90 + yearly), "2024-04": (0, 0, 0, 0, 90, yearly), "2024-05": (0, 90, 0, 0, 0, 90 + yearly),
    }
    got = {r.month: tuple(r)[1:] for r in moves.collect()}
    assert got.keys() == expected.keys()
    assert all(abs(a - b) < 1e-9 for month in got for a, b in zip(got[month], expected[month]))
    assert subscriptions.mrr_movements(payments(spark, (7, None, "A-M", 7, "2025-01-01"))).count() == 0


def test_cohort_lifetime_revenue(spark):
    channels = spark.createDataFrame([("ADS", "Ads", "marketing", True)], CHANNELS)
    paid = payments(
        spark,
        (1, 1, "A-M", 10, "2024-01-31", "ADS"), (2, 1, "A-M", 5, "2024-03-01", "x"), (3, 2, "A-M", 20, "2024-01-02", "ADS"),
        (4, 3, "A-M", 7, "2024-01-02", "ads"), (4, 3, "A-M", 7, "2024-01-02", "ads"), (5, None, "A-M", 7, "2024-04-02"),
    )
    assert collected(subscriptions.cohort_lifetime_revenue(paid, channels)) == [
        *[("2024-01", "marketing", i, 2, total, total / 2) for i, total in enumerate([30, 30, 35, 35])],
        *[("2024-01", None, i, 1, 7, 7.0) for i in range(4)],
    ]


def test_onboarding_effect(spark):
    """In channel X one of two assisted merchants is active against none of one other; in Y nobody is comparable."""
    rows = [
        {"url_id": "a", "payment_date": "2024-01-15", "onboard_date": "1/2/2024", "data_channel": "x "},
        {"url_id": "b", "payment_date": "2024-01", "onboard_date": "1/2/2024", "data_channel": "X"},
        {"url_id": "c", "payment_date": "2024-01", "onboard_date": "1/5/2024", "data_channel": "X"},
        {"url_id": "d", "payment_date": "2024-01", "onboard_date": "1/2/2024", "data_channel": "Y"},
        {"url_id": "e", "payment_date": "2024-02", "data_channel": "Y"}, {"url_id": "f", "payment_date": "2024-06"}, {"url_id": "g"},
    ]
    prepared = prepare(roster(spark, *rows), ReportOptions(monthly_cohorts=True))
    status = spark.createDataFrame([(u, "Active" if u in "adef" else "Non active") for u in "abcdefg"], "url_id string, status string")
    found = onboarding_effect(merchants_to_compare(prepared, payments(spark), dt.date(2024, 3, 31)), status)
    assert [(*tuple(r)[:4], r.raw_gap and round(r.raw_gap, 9), r.effect) for r in found.orderBy("cohort").collect()] == [
        ("2024-01", 4, 3, 2, round(200 / 3, 9), 50.0), ("2024-02", 1, 0, 0, None, None),
    ]


def test_roster_repair_falls_back_only_on_unique_matches(spark):
    stores = spark.createDataFrame([(i, slug, "s", NOON, False) for i, slug in [(1, "one"), (2, "Two"), (3, "two "), (4, None), (5, "five")]], STORES)
    channels = spark.createDataFrame([("ADS", "Ads", "marketing", True)], CHANNELS)
    paid = payments(spark, (1, 1, "A-M", 1, "2024-02-01"), (2, None, "A-M", 1, "2024-01-09"), (3, 4, "A-M", 1, None))
    rows = [
        {"invoice_no": "INV1", "url_id": "old", "data_channel": " ads ", "payment_date": "soon"},
        {"invoice_no": "INV2", "url_id": " FIVE", "data_channel": "Ad", "payment_date": "2024-03-09"},
        {"invoice_no": "inv1", "url_id": "two", "payment_date": "2024-02"},
        {"invoice_no": "INV3", "url_id": "keep"}, {"store_id": 9, "url_id": "one"}, {"store_id": 9, "url_id": "one"}, {},
    ]
    found = repaired_roster(roster(spark, *rows), paid, stores, channels)
    assert collected(found, "store_id", "url_id", "data_channel", "payment_date", "repairs") == [
        (1, "one", "ADS", "2024-02", ["store_id", "url_id", "data_channel", "payment_date"]),
        (4, "keep", None, None, ["store_id"]),
        (5, "five", "Ad", "2024-03", ["store_id", "url_id", "payment_date"]),
        (9, "one", None, None, []), (9, "one", None, None, []),
        (None, "two", None, "2024-02", []),
    ]


def test_merchant_master(spark):
    stores = spark.createDataFrame([(1, "one", "One", NOON, False), (2, None, "Two", NOON, True)], STORES)
    channels = spark.createDataFrame([("ADS", "Ads", "marketing", True)], CHANNELS)
    listed = [{"store_id": 1, "period": "2024-01"}, {"store_id": 1, "period": "2024-01"}, {"store_id": 1, "period": "2024-02"}, {"store_id": 7}]
    paid = payments(
        spark, (2, 1, "A-M", 3, "2024-01-31", "ADS"), (2, 1, "A-M", 3, "2024-01-31", "ADS"), (3, 1, "GIFT", 4, "2024-02-28"), (4, 7, "A-M", 1, "2024-01-01")
    )
    trade = sales(spark, (1, "2024-01-05", 3), (1, "2024-01-06", 0), (1, "2024-01-07", 2), (7, "2024-01-05", 1))
    found = merchant_master(stores, roster(spark, *listed), paid, channels, recap.current_paid_rows(trade))
    assert collected(found) == [
        (1, "one", "One", False, 2, "2024-02", 2, 7, day("2024-01-31"), "marketing", day("2024-02-29"), 2, day("2024-01-05"), day("2024-01-07"), 5),
        (2, None, "Two", True, 0, None, 0, 0, None, None, None, 0, None, None, 0),
    ]


def test_alerts_on_unstarted_payers_come_and_go(spark):
    root = tempfile.mkdtemp(prefix="unstarted-")
    for feed in ("payments", "sales"):
        os.mkdir(f"{root}/{feed}")

    def run(paid=None, sold=None):
        for feed, rows in (("payments", paid), ("sales", sold)):
            if rows is not None:
                rows.coalesce(1).write.mode("append").parquet(f"{root}/{feed}")
        alerts = jobs.unstarted_payers(
            spark, read_stream(spark, f"{root}/payments", "payments"), read_stream(spark, f"{root}/sales", "daily_sales"),
            f"{root}/target", f"{root}/checkpoint", dt.date(2024, 1, 1), dt.date(2024, 1, 31),
        )
        return [(r.store_id, r.paid_date.day, r.deadline.day, r.invoice_no) for r in alerts.orderBy("store_id").collect()]

    first = payments(spark, (1, 1, "A-M", 1, "2024-01-10"), (2, 2, "A-M", 1, "2024-01-24"), (3, 3, "A-M", 1, "2024-01-25"), (4, 4, "A-M", 1, "2023-12-31"))
    assert run(sold=sales(spark, (2, "2024-01-23", 5), (1, "2024-01-18", 5))) == []
    assert run(paid=first) == [(1, 10, 17, "INV1"), (2, 24, 31, "INV2")]
    assert run(sold=sales(spark, (1, "2024-01-17", 5, 1), (2, "2024-01-24", 0, 1))) == [(2, 24, 31, "INV2")]
    assert run(sold=sales(spark, (1, "2024-01-17", 0, 2))) == [(1, 10, 17, "INV1"), (2, 24, 31, "INV2")]
    assert run(paid=payments(spark, (9, 1, "A-M", 1, "2024-01-11"), (8, 2, "A-M", 1, "2024-01-20")), sold=sales(spark, (1, "2024-01-17", 5, 1))) == [(1, 10, 17, "INV1")]
    assert run() == [(1, 10, 17, "INV1")]
