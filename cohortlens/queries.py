"""Named queries: one ``(spark, tables_dir)`` entry point per report or extract.

``tables_dir`` is a folder holding one ``<table>.parquet`` per input table
(roster, stores, daily_sales, payments, channels).  Each function reads what
it needs with the declared schemas and returns a lazy DataFrame; parameters
such as the run date take the defaults below, and the underlying operators
accept any value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_OPTIONS, ReportOptions
from cohortlens.operators import activity, cohort, roster
from cohortlens.plans.report import build_report, prepare
from cohortlens.sources.tables import TableSource

# Default parameters: the run date of the daily job is the last sales day of
# the recap, and range queries cover that month.
AS_OF = dt.date(2024, 3, 31)
RANGE_FIRST = dt.date(2024, 3, 1)
RANGE_LAST = dt.date(2024, 3, 31)
KNOWN_AT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    src = TableSource(tables_dir)
    return [src.read(spark, n) for n in names]


def _plan(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, options=DEFAULT_OPTIONS, latest_only=False):
    r, s, st = _read(spark, tables_dir, "roster", "daily_sales", "stores")
    return build_report(r, s, st, as_of, options, latest_only)


# --- roster ---------------------------------------------------------------


def roster_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster with blank rows dropped, the onboarding month and the cohort label."""
    (r,) = _read(spark, tables_dir, "roster")
    return prepare(r)


def roster_latest_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared roster rows of the latest load period."""
    (r,) = _read(spark, tables_dir, "roster")
    return prepare(r, latest_only=True)


# --- activity -------------------------------------------------------------


def paid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid window rows of roster stores with the directory's slug."""
    return _plan(spark, tables_dir).paid


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster slug x every window day."""
    return _plan(spark, tables_dir).spine


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled daily series of roster merchants with the low-sales flag."""
    return _plan(spark, tables_dir).daily_activity


def activity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant x day matrix over the window."""
    return _plan(spark, tables_dir).activity_matrix


def activity_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low days, mean daily transactions and status per roster merchant."""
    return _plan(spark, tables_dir).activity_status


def activity_status_summed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity status judged on daily totals instead of single recap rows."""
    opts = ReportOptions(sum_duplicate_days=True)
    return _plan(spark, tables_dir, options=opts).activity_status


def merchant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per roster entry with its activity and flags."""
    return _plan(spark, tables_dir).merchant_summary


# --- cohort report --------------------------------------------------------


def cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cohort onboarding funnel and activity report for the run date."""
    return _plan(spark, tables_dir).cohort_report()


def cohort_active_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquired and active merchants and the active share per cohort."""
    return cohort.cohort_active_rate(_plan(spark, tables_dir).merchant_summary)


def cohort_report_empty_as_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort report where metrics without matching merchants are 0."""
    opts = ReportOptions(empty_as_zero=True)
    return _plan(spark, tables_dir, options=opts).cohort_report()


def cohort_report_by_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort report counting every metric by slug."""
    opts = ReportOptions(count_by_slug=True)
    return _plan(spark, tables_dir, options=opts).cohort_report()


def cohort_report_monthly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort report with cohorts parsed into calendar months."""
    opts = ReportOptions(monthly_cohorts=True)
    return _plan(spark, tables_dir, options=opts).cohort_report()


def cohort_report_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort report with all four corrections applied."""
    return _plan(spark, tables_dir, options=DEFAULT_OPTIONS.corrected()).cohort_report()


def cohort_report_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onboarding and activity rates per cohort and acquisition channel."""
    (channels,) = _read(spark, tables_dir, "channels")
    return cohort.cohort_report_by_channel(_plan(spark, tables_dir).merchant_summary, channels)


def cohort_product_status_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants per cohort by sales status and product status."""
    return cohort.product_status_crosstab(_plan(spark, tables_dir).merchant_summary)


def top_merchants_per_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten merchants per cohort with the most paid transactions in the window."""
    return cohort.top_merchants(_plan(spark, tables_dir).merchant_summary, k=10)


def inactive_followup_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-onboarded merchants that are still Non active."""
    return cohort.inactive_followup(_plan(spark, tables_dir).merchant_summary)


def cohort_report_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-on-week change of each cohort's active merchants and share."""
    now = _plan(spark, tables_dir, AS_OF).cohort_report()
    before = _plan(spark, tables_dir, AS_OF - dt.timedelta(days=7)).cohort_report()
    return cohort.report_change(now, before)


def store_activity_status_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """8-day status of every store in the directory from the current recap."""
    from cohortlens.operators import recap

    sales, stores = _read(spark, tables_dir, "daily_sales", "stores")
    return activity.store_activity_status(stores, recap.current_paid_rows(sales), AS_OF)


# --- roster quality -------------------------------------------------------


def roster_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load period: missing ids, slugs, counts, bad dates and copies."""
    (r,) = _read(spark, tables_dir, "roster")
    return roster.quality_summary(r)


def roster_repeated_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slugs on more than one roster row."""
    (r,) = _read(spark, tables_dir, "roster")
    return roster.repeated_slugs(prepare(r))


def roster_slug_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster slugs that differ from the store directory's."""
    r, st = _read(spark, tables_dir, "roster", "stores")
    return roster.slug_mismatch(prepare(r), st)


def onboarding_lag_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months between cohort and assisted onboarding, per cohort."""
    (r,) = _read(spark, tables_dir, "roster")
    return roster.onboarding_lag(prepare(r))


# --- jobs -----------------------------------------------------------------

SALES_FIRST = dt.date(2023, 10, 1)
SALES_LAST = dt.date(2024, 3, 31)
FIRST_MONTH = "2023-10"
LAST_MONTH = "2024-03"


def cohort_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily cohort job into a fresh run folder; returns the appended report rows."""
    from cohortlens.plans import jobs
    from cohortlens.sources.sinks import new_run_dir

    result = jobs.run_cohort_job(spark, TableSource(tables_dir), new_run_dir(spark, "cohort_report_job"), AS_OF)
    return result.report


def latest_period_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cohort job on the roster's latest load period into its own folder."""
    from cohortlens.plans import jobs
    from cohortlens.sources.sinks import new_run_dir

    result = jobs.run_cohort_job(
        spark, TableSource(tables_dir), new_run_dir(spark, "latest_period_report_job"), AS_OF, latest_only=True
    )
    return result.report


def report_snapshot_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job for the run date, then rerun it; the history keeps one snapshot."""
    from cohortlens.plans import jobs
    from cohortlens.sources.sinks import new_run_dir

    root = new_run_dir(spark, "report_snapshot_rerun")
    jobs.run_cohort_job(spark, TableSource(tables_dir), root, AS_OF, export=False)
    return jobs.run_snapshot_rerun(spark, TableSource(tables_dir), root, AS_OF)


def report_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill one report snapshot per run date of the default range."""
    from cohortlens.plans import backfill
    from cohortlens.sources.sinks import new_run_dir

    return backfill.run_backfill(
        spark, TableSource(tables_dir), new_run_dir(spark, "report_history_backfill"), RANGE_FIRST, RANGE_LAST
    )


def cohort_report_history_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, the change of every report metric between the two latest history snapshots.

    The history is the backfilled report of the default range, so the diff
    compares the last run date with the one before it.
    """
    return cohort.report_history_diff(report_history_backfill(spark, tables_dir))


def new_merchant_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract stores first paying in the three months up to the end date."""
    from cohortlens.plans import extract
    from cohortlens.sources.sinks import new_run_dir

    return extract.run_new_merchant_extract(
        spark, TableSource(tables_dir), new_run_dir(spark, "new_merchant_extract_job"), AS_OF, months=3
    )


def roster_ingest_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the roster, flag failing rows with reasons and quarantine them."""
    from cohortlens.plans import ingest
    from cohortlens.sources.sinks import new_run_dir

    return ingest.run_roster_ingest(spark, TableSource(tables_dir), new_run_dir(spark, "roster_ingest_validated"))


def roster_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the onboarding sheet with repaired store ids, slugs, channels and cohorts."""
    from cohortlens.plans import merchants
    from cohortlens.sources.sinks import new_run_dir

    return merchants.run_roster_repair(spark, TableSource(tables_dir), new_run_dir(spark, "roster_repair_job"))


def merchant_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one wide row per store with its listing, subscription and trading history."""
    from cohortlens.plans import merchants
    from cohortlens.sources.sinks import new_run_dir

    return merchants.run_merchant_master(spark, TableSource(tables_dir), new_run_dir(spark, "merchant_master_job"))


def daily_followup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the day's call list: each store that needs a call once, with all reasons."""
    from cohortlens.plans import merchants
    from cohortlens.sources.sinks import new_run_dir

    return merchants.run_daily_followup(spark, TableSource(tables_dir), new_run_dir(spark, "daily_followup_job"), AS_OF)


def onboarding_sheet_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the onboarding sheet with a row for each newly paying merchant that it lacks."""
    from cohortlens.plans import merchants
    from cohortlens.sources.sinks import new_run_dir

    return merchants.run_sheet_update(spark, TableSource(tables_dir), new_run_dir(spark, "onboarding_sheet_update_job"))


# --- recap ----------------------------------------------------------------


def sales_recap_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current recap: the latest restatement of every store, outlet, day and paid flag."""
    from cohortlens.plans import recap_merge
    from cohortlens.sources.sinks import new_run_dir

    return recap_merge.run_recap_upsert(spark, TableSource(tables_dir), new_run_dir(spark, "sales_recap_upsert"))


def restated_recap_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recap keys whose count was restated, first and last values."""
    from cohortlens.operators import recap

    (sales,) = _read(spark, tables_dir, "daily_sales")
    return recap.restated_keys(sales)


def duplicate_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-days with several paid rows: outlets versus re-sent copies."""
    from cohortlens.operators import recap

    (sales,) = _read(spark, tables_dir, "daily_sales")
    return recap.duplicate_store_days(sales)


def sales_orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily recap rows naming stores missing from the directory."""
    from cohortlens.operators import recap

    sales, stores = _read(spark, tables_dir, "daily_sales", "stores")
    return recap.orphan_rows(sales, stores)


def recap_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recap rows by days between sales day and local recap day."""
    from cohortlens.operators import recap

    (sales,) = _read(spark, tables_dir, "daily_sales")
    return recap.recap_lag_distribution(sales)


def outlet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet: trading days, transactions, first and last day."""
    from cohortlens.operators import recap

    (sales,) = _read(spark, tables_dir, "daily_sales")
    return recap.outlet_activity(recap.current_paid_rows(sales))


def weekly_active_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform-wide weekly trading stores and paid transactions."""
    from cohortlens.operators import recap

    (sales,) = _read(spark, tables_dir, "daily_sales")
    return recap.weekly_active_stores(recap.current_paid_rows(sales))


def low_sales_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive low-sales days per store over the sales span."""
    from cohortlens.operators import recap

    (sales,) = _read(spark, tables_dir, "daily_sales")
    return recap.low_sales_streaks(recap.current_paid_rows(sales), SALES_FIRST, SALES_LAST)


def trx_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-days far outside the store's trailing 28-day behaviour."""
    from cohortlens.operators import recap

    (sales,) = _read(spark, tables_dir, "daily_sales")
    last_day = sales.agg(F.max("sales_date")).scalar()
    return recap.trx_anomaly_days(recap.current_paid_rows(sales), last_day)


def cohort_monthly_trx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid transactions and trading stores per roster cohort and month."""
    from cohortlens.operators import recap

    r, sales = _read(spark, tables_dir, "roster", "daily_sales")
    return recap.cohort_monthly_trx(prepare(r), recap.current_paid_rows(sales))


def cohort_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of each monthly cohort's stores."""
    from cohortlens.operators import recap

    r, sales = _read(spark, tables_dir, "roster", "daily_sales")
    return recap.cohort_retention_weekly(prepare(r), recap.current_paid_rows(sales), SALES_LAST)


def roster_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort: listed stores that never had a paid transaction."""
    from cohortlens.operators import recap

    r, sales = _read(spark, tables_dir, "roster", "daily_sales")
    return recap.roster_without_sales(prepare(r), sales)


# --- payments -------------------------------------------------------------


def payments_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice."""
    from cohortlens.operators import payments

    (p,) = _read(spark, tables_dir, "payments")
    return payments.deduplicated(p)


def acquisitions_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly paying stores per month and channel."""
    from cohortlens.operators import payments

    (p,) = _read(spark, tables_dir, "payments")
    return payments.acquisitions_monthly(p)


def plan_mix_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting plans of newly acquired stores per month."""
    from cohortlens.operators import payments

    (p,) = _read(spark, tables_dir, "payments")
    return payments.plan_mix(p)


def renewal_rate_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new stores that paid again."""
    from cohortlens.operators import payments

    (p,) = _read(spark, tables_dir, "payments")
    return payments.renewal_rate(p)


def revenue_monthly_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices, revenue and paying stores per month and plan."""
    from cohortlens.operators import payments

    (p,) = _read(spark, tables_dir, "payments")
    return payments.revenue_by_plan(p)


def mrr_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly recurring revenue and subscribers."""
    from cohortlens.operators import payments

    (p,) = _read(spark, tables_dir, "payments")
    return payments.mrr_by_month(p)


def subscription_expiry_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose subscription ends within 30 days of the run date."""
    from cohortlens.operators import payments

    (p,) = _read(spark, tables_dir, "payments")
    return payments.expiring_subscriptions(p, AS_OF, 30)


def billing_account_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing accounts paying for several stores."""
    from cohortlens.operators import payments

    (p,) = _read(spark, tables_dir, "payments")
    return payments.billing_accounts(p)


def roster_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New paying stores of the roster's months missing from the roster."""
    from cohortlens.operators import payments

    p, r = _read(spark, tables_dir, "payments", "roster")
    return payments.coverage_gaps(p, prepare(r), FIRST_MONTH, LAST_MONTH)


def roster_payment_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster invoices unknown to payments or disagreeing on store or month."""
    from cohortlens.operators import payments

    r, p = _read(spark, tables_dir, "roster", "payments")
    return payments.roster_payment_mismatch(prepare(r), p)


def payment_to_onboard_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from invoice payment to assisted onboarding, per cohort."""
    from cohortlens.operators import payments

    r, p = _read(spark, tables_dir, "roster", "payments")
    return payments.payment_to_onboard_days(r, p)


def unbilled_trading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading store: days under a subscription, after it lapsed, and before any payment."""
    from cohortlens.operators import recap, subscriptions

    sales, p = _read(spark, tables_dir, "daily_sales", "payments")
    return subscriptions.unbilled_trading(recap.current_paid_rows(sales), p)


def mrr_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly recurring revenue won and lost, by kind of movement."""
    from cohortlens.operators import subscriptions

    (p,) = _read(spark, tables_dir, "payments")
    return subscriptions.mrr_movements(p)


def cohort_lifetime_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative revenue per newly acquired store, by acquisition month and channel group."""
    from cohortlens.operators import subscriptions

    p, channels = _read(spark, tables_dir, "payments", "channels")
    return subscriptions.cohort_lifetime_revenue(p, channels)


def subscription_cost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and plan, the median share of turnover that merchants pay for it."""
    from cohortlens.operators import recap, subscriptions

    p, sales = _read(spark, tables_dir, "payments", "daily_sales")
    return subscriptions.subscription_cost_share(p, recap.current_paid_rows(sales), FIRST_MONTH, LAST_MONTH)


def time_to_first_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel group and day since payment, the share of new stores still waiting for their first sale."""
    from cohortlens.operators import recap, starting_and_stopping

    p, channels, sales = _read(spark, tables_dir, "payments", "channels", "daily_sales")
    return starting_and_stopping.time_to_first_sale(p, channels, recap.current_paid_rows(sales), SALES_FIRST, SALES_LAST)


def lasting_trade_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose trade fell to a lasting lower level, with the day and both levels."""
    from cohortlens.operators import recap, starting_and_stopping

    (sales,) = _read(spark, tables_dir, "daily_sales")
    return starting_and_stopping.lasting_trade_drops(recap.current_paid_rows(sales), SALES_FIRST, SALES_LAST)


def onboarding_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, how much higher the active share of assisted merchants is than that of like merchants."""
    from cohortlens.operators import onboarding_effect as effect

    (p,) = _read(spark, tables_dir, "payments")
    plan = _plan(spark, tables_dir, options=ReportOptions(monthly_cohorts=True, sum_duplicate_days=True))
    return effect.onboarding_effect(effect.merchants_to_compare(plan.prepared, p, AS_OF), plan.activity_status)


# --- timelines ------------------------------------------------------------


def _timeline(spark: SparkSession, tables_dir: str, first=RANGE_FIRST, last=RANGE_LAST, options=DEFAULT_OPTIONS):
    from cohortlens.operators import timeline

    r, sales, stores = _read(spark, tables_dir, "roster", "daily_sales", "stores")
    prepared = prepare(r, options)
    paid = activity.paid_sales_between(sales, stores, prepared, first - dt.timedelta(days=options.lookback_days), last)
    return prepared, timeline.status_timeline(prepared, paid, first, last, options)


def merchant_status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each roster merchant's status for every run date of the range."""
    _, tl = _timeline(spark, tables_dir)
    return tl


def status_history_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct a stored status history for sales recorded after the range's end; returns the judgements that changed."""
    from cohortlens.plans import status_history
    from cohortlens.sources.sinks import new_run_dir

    run = (spark, TableSource(tables_dir), new_run_dir(spark, "status_history_refresh_job"), RANGE_FIRST, RANGE_LAST, KNOWN_AT)
    status_history.store_history(*run)
    return status_history.refresh_history(*run)


def status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run dates on which a merchant's status flips."""
    from cohortlens.operators import timeline

    _, tl = _timeline(spark, tables_dir)
    return timeline.status_changes(tl)


def first_active_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First Active run date and number of Active dates per merchant."""
    from cohortlens.operators import timeline

    _, tl = _timeline(spark, tables_dir)
    return timeline.first_active_day(tl)


def merchant_reactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run dates on which merchants turn Active again, with their preceding inactive days."""
    from cohortlens.operators import timeline

    _, tl = _timeline(spark, tables_dir)
    return timeline.reactivations(tl)


def cohort_activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active share of each cohort for every run date of the range."""
    from cohortlens.operators import timeline

    prepared, tl = _timeline(spark, tables_dir)
    return timeline.cohort_activity_trend(prepared, tl)


# --- approximate ----------------------------------------------------------


def approx_trading_stores_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trading stores per day."""
    from cohortlens.operators import sketches

    (sales,) = _read(spark, tables_dir, "daily_sales")
    return sketches.trading_stores_by_day(sales)


def approx_avg_trx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of merchants' mean daily transactions."""
    from cohortlens.operators import sketches

    return sketches.avg_trx_quantiles(_plan(spark, tables_dir).merchant_summary)


def approx_heavy_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores dominating the paid recap rows."""
    from cohortlens.operators import sketches

    (sales,) = _read(spark, tables_dir, "daily_sales")
    return sketches.heavy_stores(sales)


def merchant_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores linked into merchant groups through billing accounts and slugs."""
    from cohortlens.operators import identity
    from cohortlens.sources.sinks import shared_work_dir

    shared_work_dir(spark)
    stores, p, r = _read(spark, tables_dir, "stores", "payments", "roster")
    return identity.identity_groups(stores, p, prepare(r))


# --- streaming --------------------------------------------------------------


def _stream_run(spark: SparkSession, tables_dir: str, table: str, job: str):
    from cohortlens.sources.sinks import is_folder, new_run_dir
    from cohortlens.streaming.io import read_stream

    root = new_run_dir(spark, job)
    path = f"{tables_dir}/{table}.parquet"
    if is_folder(spark, path):
        stream = read_stream(spark, path, table)
    else:
        stream = read_stream(spark, tables_dir, table, file_glob=f"{table}.parquet")
    return stream, f"{root}/target", f"{root}/_checkpoint"


def streaming_recap_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the recap into the current recap table, merging restatements."""
    from cohortlens.streaming import jobs

    stream, target, ckpt = _stream_run(spark, tables_dir, "daily_sales", "streaming_recap_current")
    return jobs.recap_current(spark, stream, target, ckpt)


def streaming_store_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the recap into running paid totals per store and day."""
    from cohortlens.streaming import jobs

    stream, target, ckpt = _stream_run(spark, tables_dir, "daily_sales", "streaming_store_day_totals")
    return jobs.store_day_totals(spark, stream, target, ckpt)


def streaming_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the recap into per-day late-arrival counts."""
    from cohortlens.streaming import jobs

    stream, target, ckpt = _stream_run(spark, tables_dir, "daily_sales", "streaming_late_arrivals")
    return jobs.late_arrivals(spark, stream, target, ckpt)


def streaming_recap_load_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the recap into hourly load figures."""
    from cohortlens.streaming import jobs

    stream, target, ckpt = _stream_run(spark, tables_dir, "daily_sales", "streaming_recap_load_hourly")
    return jobs.recap_load_hourly(spark, stream, target, ckpt)


def streaming_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream payments into daily invoiced revenue, each invoice once."""
    from cohortlens.streaming import jobs

    stream, target, ckpt = _stream_run(spark, tables_dir, "payments", "streaming_daily_revenue")
    return jobs.daily_revenue(spark, stream, target, ckpt)


def streaming_first_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream payments into each store's first payment."""
    from cohortlens.streaming import jobs

    stream, target, ckpt = _stream_run(spark, tables_dir, "payments", "streaming_first_payments")
    return jobs.first_payments(spark, stream, target, ckpt)


def streaming_merchant_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the recap into roster merchants' status for the latest sales day."""
    from cohortlens.streaming import jobs

    r, stores = _read(spark, tables_dir, "roster", "stores")
    stream, target, ckpt = _stream_run(spark, tables_dir, "daily_sales", "streaming_merchant_status")
    return jobs.merchant_status(spark, stream, prepare(r), stores, target, ckpt)


def streaming_unstarted_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream payments and the recap into alerts on newly paying stores without a paid sale in their first days."""
    from cohortlens.streaming import jobs

    payments, target, ckpt = _stream_run(spark, tables_dir, "payments", "streaming_unstarted_payers")
    sales, _, _ = _stream_run(spark, tables_dir, "daily_sales", "streaming_unstarted_payers")
    return jobs.unstarted_payers(spark, payments, sales, target, ckpt, SALES_FIRST, SALES_LAST)


# --- models -----------------------------------------------------------------

CHURN_TRAIN_END = dt.date(2024, 3, 23)
CHURN_PREDICT_DATE = dt.date(2024, 3, 31)
FORECAST_CUTOFF = dt.date(2024, 3, 24)
