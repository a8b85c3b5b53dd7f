"""Reference SQL of the named queries, for checking the Spark plans.

Each query that plain SQL can state has a DuckDB ``.sql`` file beside the
operators that compute it.  The files are templates: ``${...}`` fields take
the query's parameters (dates become SQL date literals) and shared CTE
blocks (``report_ctes``, ``recap_ctes``, ``payments_ctes``,
``timeline_ctes``).  ``render(name)`` returns the statement for a named
query with its default parameters; it runs over views named after the input
tables.  The SQL is deliberately written the straightforward way (outer
joins, row_number windows, dense grids, recursive closure) rather than the
way the Spark operators are planned, so that it checks them independently.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from cohortlens import queries

_FOLDERS = [Path(__file__).parent / d for d in ("operators", "plans", "streaming")]


def _lit(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def _read(name: str) -> Template:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return Template(path.read_text())
    raise FileNotFoundError(f"{name}.sql")


_MONTHLY_COHORT = (
    "CASE WHEN regexp_full_match(trim(payment_date), '[0-9]{4}-[0-9]{2}') "
    "THEN strftime(try_strptime(trim(payment_date), '%Y-%m'), '%Y-%m') "
    "WHEN regexp_full_match(trim(payment_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN strftime(try_strptime(trim(payment_date), '%Y-%m-%d'), '%Y-%m') END"
)


def render_file(
    file: str,
    as_of: dt.date = queries.AS_OF,
    first: dt.date = queries.RANGE_FIRST,
    last: dt.date = queries.RANGE_LAST,
    monthly_cohorts: bool = False,
    sum_duplicate_days: bool = False,
    latest_only: bool = False,
    count_by_slug: bool = False,
    empty_as_zero: bool = False,
    as_of_sql: str | None = None,
    **extra: str,
) -> str:
    """Render one SQL template with its parameters and the shared CTE blocks.

    ``as_of_sql`` replaces the run date by a SQL expression (for example the
    latest sales day of the recap).
    """
    dates = {
        "as_of": _lit(as_of),
        "start": _lit(as_of - dt.timedelta(days=7)),
        "first": _lit(first),
        "last": _lit(last),
        "range_start": _lit(first - dt.timedelta(days=7)),
        "end_date": _lit(as_of),
    }
    if as_of_sql is not None:
        dates.update(as_of=f"({as_of_sql})", start=f"(({as_of_sql}) - 7)", end_date=f"({as_of_sql})")
    report_ctes = _read("report_ctes").substitute(
        cohort_expr=_MONTHLY_COHORT if monthly_cohorts else "payment_date",
        daily_source="daily_summed" if sum_duplicate_days else "daily",
        selection="WHERE period = (SELECT max(period) FROM prepared)" if latest_only else "",
        **dates,
    )
    fields = {
        "ctes": report_ctes,
        "recap_ctes": _read("recap_ctes").template,
        "payments_ctes": _read("payments_ctes").template,
        "timeline_ctes": _read("timeline_ctes").substitute(**dates),
        "store_key": "url_id" if count_by_slug else "store_id",
        "empty_as_zero": "TRUE" if empty_as_zero else "FALSE",
        "first_month": queries.FIRST_MONTH,
        "last_month": queries.LAST_MONTH,
        **dates,
        **extra,
    }
    return _read(file).substitute(fields)


def _report_change() -> str:
    now = render_file("cohort_report")
    before = render_file("cohort_report", as_of=queries.AS_OF - dt.timedelta(days=7))
    return (
        "SELECT n.cohort, n.active AS active_now, b.active AS active_before, n.active - b.active AS active_change, "
        "n.pct_active AS pct_active_now, b.pct_active AS pct_active_before, "
        "round_even((n.pct_active - b.pct_active) * 100, 0) / 100 AS pct_active_change "
        f"FROM ({now}) n JOIN ({before}) b ON b.cohort = n.cohort"
    )


_QUERIES: dict[str, tuple[str, dict]] = {
    "roster_prepared": ("roster_prepared", {}),
    "roster_latest_period": ("roster_prepared", {"latest_only": True}),
    "paid_sales": ("paid_sales", {}),
    "date_spine": ("date_spine", {}),
    "daily_activity": ("daily_activity", {}),
    "activity_matrix": ("activity_matrix", {}),
    "activity_status": ("activity_status", {}),
    "activity_status_summed_days": ("activity_status", {"sum_duplicate_days": True}),
    "merchant_summary": ("merchant_summary", {}),
    "cohort_report": ("cohort_report", {}),
    "cohort_active_rate": ("cohort_active_rate", {}),
    "cohort_report_empty_as_zero": ("cohort_report", {"empty_as_zero": True}),
    "cohort_report_by_slug": ("cohort_report", {"count_by_slug": True}),
    "cohort_report_monthly_cohorts": ("cohort_report", {"monthly_cohorts": True}),
    "cohort_report_corrected": (
        "cohort_report",
        {"monthly_cohorts": True, "sum_duplicate_days": True, "count_by_slug": True, "empty_as_zero": True},
    ),
    "cohort_report_by_channel": ("cohort_report_by_channel", {}),
    "cohort_product_status_crosstab": ("cohort_product_status_crosstab", {}),
    "top_merchants_per_cohort": ("top_merchants_per_cohort", {}),
    "inactive_followup_list": ("inactive_followup_list", {}),
    "cohort_report_job": ("cohort_report", {}),
    "latest_period_report_job": ("cohort_report", {"latest_only": True}),
    "report_snapshot_rerun": ("cohort_report", {}),
    "store_activity_status_all": ("store_activity_status_all", {}),
    "roster_quality_summary": ("roster_quality_summary", {}),
    "roster_repeated_slugs": ("roster_repeated_slugs", {}),
    "roster_slug_mismatch": ("roster_slug_mismatch", {}),
    "onboarding_lag_by_cohort": ("onboarding_lag_by_cohort", {}),
    "sales_recap_upsert": ("sales_recap_upsert", {}),
    "roster_ingest_validated": ("roster_ingest_validated", {}),
    "restated_recap_keys": ("restated_recap_keys", {}),
    "duplicate_store_days": ("duplicate_store_days", {}),
    "sales_orphan_rows": ("sales_orphan_rows", {}),
    "recap_lag_distribution": ("recap_lag_distribution", {}),
    "outlet_activity": ("outlet_activity", {}),
    "weekly_active_stores": ("weekly_active_stores", {}),
    "low_sales_streaks": (
        "low_sales_streaks",
        {"first": queries.SALES_FIRST, "last": queries.SALES_LAST},
    ),
    "trx_anomaly_days": ("trx_anomaly_days", {}),
    "cohort_monthly_trx": ("cohort_monthly_trx", {}),
    "cohort_retention_weekly": ("cohort_retention_weekly", {"last": queries.SALES_LAST}),
    "roster_without_sales": ("roster_without_sales", {}),
    "payments_deduplicated": ("payments_deduplicated", {}),
    "new_merchant_extract_job": ("new_merchant_extract_job", {}),
    "acquisitions_monthly": ("acquisitions_monthly", {}),
    "plan_mix_by_cohort": ("plan_mix_by_cohort", {}),
    "renewal_rate_by_cohort": ("renewal_rate_by_cohort", {}),
    "revenue_monthly_by_plan": ("revenue_monthly_by_plan", {}),
    "mrr_by_month": ("mrr_by_month", {}),
    "subscription_expiry_list": ("subscription_expiry_list", {}),
    "billing_account_stores": ("billing_account_stores", {}),
    "roster_coverage_gaps": ("roster_coverage_gaps", {}),
    "roster_payment_mismatch": ("roster_payment_mismatch", {}),
    "payment_to_onboard_days": ("payment_to_onboard_days", {}),
    "unbilled_trading": ("unbilled_trading", {}),
    "mrr_movements": ("mrr_movements", {}),
    "cohort_lifetime_revenue": ("cohort_lifetime_revenue", {}),
    "subscription_cost_share": ("subscription_cost_share", {}),
    "time_to_first_sale": ("time_to_first_sale", {"first": queries.SALES_FIRST, "last": queries.SALES_LAST}),
    "lasting_trade_drops": ("lasting_trade_drops", {"first": queries.SALES_FIRST, "last": queries.SALES_LAST, "min_days": "14"}),
    "onboarding_effect": ("onboarding_effect", {"monthly_cohorts": True, "sum_duplicate_days": True}),
    "roster_repair_job": ("roster_repair_job", {"monthly_cohort": _MONTHLY_COHORT}),
    "merchant_master_job": ("merchant_master_job", {}),
    "merchant_status_timeline": ("merchant_status_timeline", {}),
    "status_changes": ("status_changes", {}),
    "first_active_day": ("first_active_day", {}),
    "merchant_reactivations": ("merchant_reactivations", {}),
    "cohort_activity_trend": ("cohort_activity_trend", {}),
    "report_history_backfill": ("report_history_backfill", {}),
    "merchant_identity_groups": ("merchant_identity_groups", {}),
    "streaming_recap_current": ("streaming_recap_current", {}),
    "streaming_store_day_totals": ("streaming_store_day_totals", {}),
    "streaming_late_arrivals": ("streaming_late_arrivals", {}),
    "streaming_recap_load_hourly": ("streaming_recap_load_hourly", {}),
    "streaming_daily_revenue": ("streaming_daily_revenue", {}),
    "streaming_first_payments": ("streaming_first_payments", {}),
    "streaming_unstarted_payers": (
        "streaming_unstarted_payers",
        {"first": queries.SALES_FIRST, "last": queries.SALES_LAST},
    ),
    "streaming_merchant_status": (
        "streaming_merchant_status",
        {"as_of_sql": "SELECT max(sales_date) FROM daily_sales"},
    ),
}

def _report_history_diff() -> str:
    return render_file("cohort_report_history_diff", history=render_file("report_history_backfill"))


def _daily_followup() -> str:
    parts = {"fresh": "new_merchant_extract_job", "inactive": "inactive_followup_list", "expiring": "subscription_expiry_list"}
    return render_file("daily_followup_job", **{field: render_file(file) for field, file in parts.items()})


def _sheet_update() -> str:
    return render_file("onboarding_sheet_update_job", fresh=render_file("new_merchant_extract_job", as_of=dt.date(2023, 11, 30)))


def _status_refresh() -> str:
    return render_file("status_history_refresh_job", timeline=render_file("merchant_status_timeline"), known_at=queries.KNOWN_AT.isoformat())


_COMPOSED = {
    "status_history_refresh_job": _status_refresh,
    "daily_followup_job": _daily_followup,
    "onboarding_sheet_update_job": _sheet_update,
    "cohort_report_change": _report_change,
    "cohort_report_history_diff": _report_history_diff,
}


def render(name: str) -> str:
    """Reference SQL of a named query with its default parameters."""
    if name in _COMPOSED:
        return _COMPOSED[name]()
    file, kwargs = _QUERIES[name]
    return render_file(file, **kwargs)


def names() -> list[str]:
    return sorted(list(_QUERIES) + list(_COMPOSED))
