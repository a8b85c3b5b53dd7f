"""The report operators on the hand-worked case, for both jobs and every option."""

from pyspark.sql import functions as F

from cohortlens.config import ReportOptions
from cohortlens.plans.report import build_report
from cohortlens.sources.schemas import COHORT_REPORT_COLUMNS
from tests import golden


def _plan(spark, options=ReportOptions(), latest_only=False):
    return build_report(
        golden.roster(spark), golden.daily_sales(spark), golden.stores(spark), golden.AS_OF, options, latest_only
    )


def _report(plan):
    return {r["cohort"]: tuple(r[c] for c in COHORT_REPORT_COLUMNS[2:]) for r in plan.cohort_report().collect()}


def test_row_counts_all_periods(spark):
    plan = _plan(spark)
    assert plan.prepared.count() == 8
    assert plan.paid.count() == 23
    daily = plan.daily_activity
    assert daily.count() == 57
    assert daily.agg(F.sum("trx_count")).first()[0] == 217
    assert plan.merchant_summary.count() == 8
    assert plan.cohort_report().count() == 3


def test_row_counts_latest_period(spark):
    plan = _plan(spark, latest_only=True)
    assert plan.prepared.count() == 4
    assert plan.paid.count() == 13
    daily = plan.daily_activity
    assert daily.count() == 33
    assert daily.agg(F.sum("trx_count")).first()[0] == 84
    assert plan.merchant_summary.count() == 4
    report = _report(plan)
    assert set(report) == {"2024-02", "2024-03"}
    assert report["2024-02"] == golden.EXPECTED_REPORT["2024-02"]
    assert report["2024-03"] == golden.EXPECTED_REPORT["2024-03"]


def test_per_merchant_status_and_matrix(spark):
    plan = _plan(spark)
    status = {r["url_id"]: (r["low_days"], r["avg_trx"], r["status"]) for r in plan.activity_status.collect()}
    assert status == golden.EXPECTED_STATUS
    matrix = {r["url_id"]: tuple(r[1:]) for r in plan.activity_matrix.collect()}
    assert matrix == golden.EXPECTED_MATRIX


def test_report_matches_hand_worked_values(spark):
    report = _report(_plan(spark))
    assert report == golden.EXPECTED_REPORT
    row = _plan(spark).cohort_report().first()
    assert str(row["collection_date"]) == "2024-03-10"


def test_empty_as_zero(spark):
    report = _report(_plan(spark, ReportOptions(empty_as_zero=True)))
    feb = dict(zip(COHORT_REPORT_COLUMNS[2:], report["2024-02"]))
    assert feb["total_onboard"] == 2 and feb["not_onboarded"] == 0 and feb["pct_active"] == 0.0
    assert all(v is not None for values in report.values() for v in values)


def test_count_by_slug(spark):
    report = _report(_plan(spark, ReportOptions(count_by_slug=True)))
    jan = dict(zip(COHORT_REPORT_COLUMNS[2:], report["2024-01"]))
    assert jan["non_active"] == 2 and jan["not_found"] == 1


def test_sum_duplicate_days(spark):
    plan = _plan(spark, ReportOptions(sum_duplicate_days=True))
    d = plan.activity_status.where(F.col("url_id") == "d").first()
    assert (d["low_days"], d["avg_trx"]) == (7, 1.38)


def test_monthly_cohorts_parse_full_dates(spark):
    from cohortlens.operators.roster import prepare_roster

    rows = golden.roster(spark).withColumn(
        "payment_date", F.when(F.col("url_id") == "a", F.lit(" 2024-01-15 ")).otherwise(F.col("payment_date"))
    )
    verbatim = {r["cohort"] for r in prepare_roster(rows).collect()}
    monthly = {r["cohort"] for r in prepare_roster(rows, monthly_cohorts=True).collect()}
    assert " 2024-01-15 " in verbatim
    assert monthly == {"2024-01", "2024-02", None}


def test_null_slug_row_is_left_out_of_all_outputs(spark):
    plan = _plan(spark)
    assert plan.daily_activity.where(F.col("url_id").isNull()).count() == 0
    assert plan.merchant_summary.where(F.col("url_id").isNull()).count() == 0


def test_empty_roster_gives_empty_outputs_with_schemas(spark):
    empty = golden.roster(spark).limit(0)
    plan = build_report(empty, golden.daily_sales(spark), golden.stores(spark), golden.AS_OF)
    assert plan.daily_activity.count() == 0
    assert plan.merchant_summary.count() == 0
    assert plan.cohort_report().columns == COHORT_REPORT_COLUMNS
    assert plan.cohort_report().count() == 0


def test_repeated_slug_in_one_cohort_can_make_not_onboarded_negative(spark):
    from cohortlens.sources.schemas import ROSTER

    # Made-up roster: one slug listed twice in a cohort, once with an
    # onboarding date and once self-onboarded.
    rows = [
        ("2024-01", None, None, 1, None, "a", "2024-01", None, None, None, 10, "15/01/2024"),
        ("2024-01", None, None, 1, None, "a", "2024-01", None, None, None, 10, None),
    ]
    plan = build_report(
        spark.createDataFrame(rows, ROSTER), golden.daily_sales(spark), golden.stores(spark), golden.AS_OF
    )
    r = plan.cohort_report().first()
    assert (r["acquired"], r["total_onboard"], r["not_onboarded"]) == (1, 2, -1)


def test_stats_from_written_series_equal_direct_stats(spark):
    from cohortlens.operators.activity import activity_stats_from_daily
    from tests.compare import assert_same, spark_rows

    for options in (ReportOptions(), ReportOptions(sum_duplicate_days=True)):
        plan = _plan(spark, options)
        from_daily = activity_stats_from_daily(plan.daily_activity, golden.AS_OF, options)
        assert_same(spark_rows(from_daily.select(*plan.stats.columns)), spark_rows(plan.stats), str(options))
