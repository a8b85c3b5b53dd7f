"""Invariants of the report on generated rows, and independence from partitioning."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.config import ReportOptions
from cohortlens.plans.report import build_report
from cohortlens.sources.schemas import DAILY_SALES, ROSTER, STORES
from tests.compare import assert_same, spark_rows

AS_OF = dt.date(2024, 3, 10)


def _generate(spark, seed: int):
    """Made-up roster, directory and recap with unique slugs and unique paid merchant-days."""
    rnd = random.Random(seed)
    n = 60
    roster, stores, sales = [], [], []
    for i in range(n):
        store_id = None if rnd.random() < 0.1 else i
        cohort = rnd.choice(["2024-01", "2024-02", "2024-03", None])
        onboard = rnd.choice([None, None, "5/1/2024", "20/02/2024", "1/3/2024", "31/02/2024", "x"])
        products = rnd.choice([None, 0, 3, 5, 6, 12])
        roster.append(("2024-01", None, None, store_id, None, f"m{i}", cohort, None, None, None, products, onboard))
        stores.append((i, f"m{i}", f"store {i}", dt.datetime(2023, 1, 1), False))
        for d in range(14):
            day = AS_OF - dt.timedelta(days=d)
            if rnd.random() < 0.6:
                sales.append((i, None, day, rnd.choice([1, 1, 1, 0]), rnd.choice([None, 0, 4, 8, 9, 30]), None, dt.datetime(2024, 3, 11)))
    return (
        spark.createDataFrame(roster, ROSTER),
        spark.createDataFrame(sales, DAILY_SALES),
        spark.createDataFrame(stores, STORES),
    )


def _unique_paid_days(sales):
    return sales.dropDuplicates(["store_id", "sales_date", "is_paid"])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_report_invariants(spark, seed):
    roster, sales, stores = _generate(spark, seed)
    sales = _unique_paid_days(sales)
    plan = build_report(roster, sales, stores, AS_OF, ReportOptions(empty_as_zero=True))
    merchants = roster.where(F.col("url_id").isNotNull()).select("url_id").distinct().count()
    assert plan.daily_activity.count() == 8 * merchants
    for r in plan.cohort_report().collect():
        assert r["active_by_product"] + r["non_active_by_product"] == r["acquired"]
        assert r["total_onboard"] + r["not_onboarded"] == r["acquired"]
        assert r["regular_onboard"] + r["late_onboard"] <= r["support_onboard"]


@pytest.mark.parametrize("seed", [4, 5])
def test_results_do_not_depend_on_partitioning(spark, seed):
    roster, sales, stores = _generate(spark, seed)
    one = build_report(roster.coalesce(1), sales.coalesce(1), stores.coalesce(1), AS_OF)
    many = build_report(
        roster.repartition(7, "payment_date"), sales.repartition(11, "sales_date"), stores.repartition(5), AS_OF
    )
    assert_same(spark_rows(one.cohort_report()), spark_rows(many.cohort_report()), "report")
    assert_same(spark_rows(one.merchant_summary), spark_rows(many.merchant_summary), "summary")
    assert_same(spark_rows(one.daily_activity), spark_rows(many.daily_activity), "daily")
