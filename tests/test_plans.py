"""Physical plan checks: pushdown, pruning, no Python UDFs, no cartesian products."""

import re

import pytest

from cohortlens import queries
from tests.compare import data_dir

BATCH = [
    "paid_sales",
    "daily_activity",
    "merchant_summary",
    "cohort_report",
    "cohort_report_corrected",
    "store_activity_status_all",
    "restated_recap_keys",
    "duplicate_store_days",
    "low_sales_streaks",
    "trx_anomaly_days",
    "merchant_status_timeline",
    "cohort_activity_trend",
    "renewal_rate_by_cohort",
    "mrr_by_month",
    "approx_heavy_stores",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_udf_or_cartesian(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_sales_window_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(queries.paid_sales(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "daily_sales" in line and "Scan" in line]
    assert scan
    assert "EqualTo(is_paid,1)" in scan[0]
    assert "GreaterThanOrEqual(sales_date" in scan[0] and "LessThanOrEqual(sales_date" in scan[0]
    assert "recap_at" not in scan[0].split("ReadSchema")[1]


def test_report_expands_rows_three_times(spark):
    plan = _plan(queries.cohort_report(spark, data_dir("sf0.001")))
    line = next(x for x in plan.splitlines() if "Expand [" in x)
    body = line[line.index("Expand [") + 8 :]
    depth, projections = 0, 0
    for ch in body:
        if ch == "[":
            depth += 1
        elif ch == "]":
            if depth == 0:
                break
            depth -= 1
            if depth == 0:
                projections += 1
    assert projections == 3


def test_activity_stats_combine_sales_before_the_slug_shuffle(spark):
    import datetime as dt

    from cohortlens.operators import activity
    from cohortlens.plans.report import prepare
    from cohortlens.sources.tables import TableSource

    src = TableSource(data_dir("sf0.001"))
    prepared = prepare(src.read(spark, "roster"))
    as_of = dt.date(2024, 3, 31)
    paid = activity.paid_sales(src.read(spark, "daily_sales"), src.read(spark, "stores"), prepared, as_of)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(activity.activity_stats(prepared, paid, as_of))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    exchange = next(i for i, x in enumerate(lines) if "Exchange hashpartitioning(url_id" in x and "partial_sum" in lines[i + 1])
    # Per-day sums are combined map-side, so a merchant's raw rows never meet in one task.
    assert "partial_sum(CASE WHEN (sales_date" in lines[exchange + 1]
    scans = [x for x in lines if "FileScan" in x and "daily_sales" in x]
    assert len(scans) == 1


def test_history_diff_reads_two_date_partitions(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(queries.cohort_report_history_diff(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    # Each snapshot scan is pruned to one date partition by its date subquery.
    pruned = re.findall(r"PartitionFilters: \[[^\n]*?\(collection_date#\d+ = Subquery subquery#", plan)
    assert len(pruned) == 2, plan
