"""Per-cohort onboarding funnel and activity report.

A cohort is the payment-date label of the roster.  All metrics of a cohort
come from one aggregate over the merchant summary: Spark expands each row
once per distinct-count key and pre-aggregates before the shuffle, so the few
cohort keys never concentrate raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.config import DEFAULT_OPTIONS, ReportOptions
from cohortlens.functions.aggregates import guarded_distinct
from cohortlens.functions.numeric import round_half_even
from cohortlens.session import broadcast_if_small
from cohortlens.sources.schemas import COHORT_REPORT_COLUMNS, DAY_COLUMNS


def _pct(part: str, whole: str) -> Column:
    return round_half_even(F.col(part) / F.col(whole) * F.lit(100.0))


def funnel_metrics(options: ReportOptions = DEFAULT_OPTIONS) -> dict[str, Column]:
    """Aggregate expressions of the report for one group of summary rows, by name.

    late onboarding, active, non active and not found count store ids
    unless ``count_by_slug``; the other metrics count slugs.  Month labels
    compare as text.
    """
    store_key = "url_id" if options.count_by_slug else "store_id"
    z = options.empty_as_zero

    def d(key: str, pred: str) -> Column:
        return guarded_distinct(key, pred, z)

    return {
        "acquired": F.count_distinct("url_id"),
        "support_onboard": d("url_id", "onboard_month IS NOT NULL"),
        "regular_onboard": d("url_id", "onboard_month = cohort"),
        "late_onboard": d(store_key, "onboard_month > cohort"),
        "self_onboard": d("url_id", "status_product = 'Active' AND onboard_month IS NULL"),
        "active": d(store_key, "status = 'Active'"),
        "non_active": d(store_key, "status = 'Non active'"),
        "active_by_product": d("url_id", "status_product = 'Active'"),
        "non_active_by_product": d("url_id", "status_product = 'Non active'"),
        "not_found": d(store_key, "store_id IS NULL"),
    }


def cohort_report(
    summary: DataFrame, as_of: dt.date, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """One report row per non-NULL cohort, stamped with the run date.

    A metric with no matching row is NULL (0 with ``empty_as_zero``), and
    NULL spreads through the sums, differences and rates built on it.  Rates
    are ``part / acquired * 100`` rounded to 2 decimals, ties to even.
    Repeated roster rows are never deduplicated.
    """
    agg = summary.where(F.col("cohort").isNotNull()).groupBy("cohort").agg(
        *[c.alias(n) for n, c in funnel_metrics(options).items()]
    )
    return agg.select(
        F.lit(as_of).cast("date").alias("collection_date"),
        "cohort",
        "acquired",
        (F.col("support_onboard") + F.col("self_onboard")).alias("total_onboard"),
        "support_onboard",
        "regular_onboard",
        "late_onboard",
        "self_onboard",
        (F.col("acquired") - (F.col("support_onboard") + F.col("self_onboard"))).alias("not_onboarded"),
        "active",
        "non_active",
        "active_by_product",
        "non_active_by_product",
        "not_found",
        _pct("support_onboard", "acquired").alias("pct_onboard"),
        _pct("active", "acquired").alias("pct_active"),
    ).select(*COHORT_REPORT_COLUMNS)


def cohort_active_rate(summary: DataFrame, options: ReportOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Acquired merchants, active merchants and active share per cohort."""
    store_key = "url_id" if options.count_by_slug else "store_id"
    return (
        summary.where(F.col("cohort").isNotNull())
        .groupBy("cohort")
        .agg(
            F.count_distinct("url_id").alias("acquired"),
            guarded_distinct(store_key, "status = 'Active'", options.empty_as_zero).alias("active"),
        )
        .select("cohort", "acquired", "active", _pct("active", "acquired").alias("pct_active"))
    )


def cohort_report_by_channel(
    summary: DataFrame, channels: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Onboarding and activity rates per cohort and acquisition channel.

    The channel is the sheet's channel code trimmed and upper-cased (NULL is
    its own group); its group comes from the channel table when it is known.
    The channel table is a short list of codes; it is broadcast after a
    row-count check.
    """
    store_key = "url_id" if options.count_by_slug else "store_id"
    z = options.empty_as_zero
    grouped = (
        summary.where(F.col("cohort").isNotNull())
        .withColumn("channel", F.upper(F.trim("data_channel")))
        .groupBy("cohort", "channel")
        .agg(
            F.count_distinct("url_id").alias("acquired"),
            guarded_distinct("url_id", "onboard_month IS NOT NULL", z).alias("support_onboard"),
            guarded_distinct(store_key, "status = 'Active'", z).alias("active"),
        )
    )
    groups = broadcast_if_small(
        channels.select(F.col("channel_code").alias("channel"), "channel_group").dropDuplicates(["channel"])
    )
    return grouped.join(groups, "channel", "left").select(
        "cohort",
        "channel",
        "channel_group",
        "acquired",
        "support_onboard",
        "active",
        _pct("support_onboard", "acquired").alias("pct_onboard"),
        _pct("active", "acquired").alias("pct_active"),
    )


def product_status_crosstab(summary: DataFrame) -> DataFrame:
    """Distinct merchants per cohort, sales status and product status."""
    return (
        summary.where(F.col("cohort").isNotNull())
        .groupBy("cohort", "status", "status_product")
        .agg(F.count_distinct("url_id").alias("merchants"))
    )


def top_merchants(summary: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` merchants of each cohort with the most paid transactions in the window.

    A slug listed several times in a cohort counts once.  Ties go to the
    smaller slug (binary order).  The ranking is exact and two-staged, so a
    large cohort is never sorted in one task: the top ``k`` are first taken
    within each (cohort, slug hash bucket), then among those at most
    ``k * buckets`` candidates per cohort.
    """
    total = sum((F.col(c) for c in DAY_COLUMNS[1:]), F.col(DAY_COLUMNS[0]))
    per_slug = (
        summary.where(F.col("cohort").isNotNull())
        .select("cohort", "url_id", total.alias("total_trx"), "status")
        .dropDuplicates(["cohort", "url_id"])
    )
    order = [F.col("total_trx").desc(), F.col("url_id").asc()]
    bucket = F.pmod(F.xxhash64("url_id"), F.lit(buckets))
    local = Window.partitionBy("cohort", "bucket").orderBy(*order)
    candidates = (
        per_slug.withColumn("bucket", bucket)
        .withColumn("local_rank", F.row_number().over(local))
        .where(F.col("local_rank") <= k)
    )
    overall = Window.partitionBy("cohort").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(overall))
        .where(F.col("rank") <= k)
        .select("cohort", "rank", "url_id", "total_trx", "status")
    )


def inactive_followup(summary: DataFrame) -> DataFrame:
    """Merchants onboarded by support who are still 'Non active'."""
    return (
        summary.where((F.col("status") == "Non active") & F.col("onboard_month").isNotNull())
        .groupBy("url_id")
        .agg(
            F.first("low_days").alias("low_days"),
            F.first("avg_trx").alias("avg_trx"),
            F.array_sort(F.collect_set("cohort")).alias("cohorts"),
            F.array_sort(F.collect_set("store_id")).alias("store_ids"),
        )
    )


def report_change(now: DataFrame, before: DataFrame) -> DataFrame:
    """Change of each cohort's active merchants and share between two reports."""
    a = now.select(
        "cohort", F.col("active").alias("active_now"), F.col("pct_active").alias("pct_active_now")
    )
    b = before.select(
        "cohort", F.col("active").alias("active_before"), F.col("pct_active").alias("pct_active_before")
    )
    return a.join(b, "cohort").select(
        "cohort",
        "active_now",
        "active_before",
        (F.col("active_now") - F.col("active_before")).alias("active_change"),
        "pct_active_now",
        "pct_active_before",
        round_half_even(F.col("pct_active_now") - F.col("pct_active_before")).alias("pct_active_change"),
    )


HISTORY_METRICS = [c for c in COHORT_REPORT_COLUMNS if c not in ("collection_date", "cohort")]


def report_history_diff(history: DataFrame) -> DataFrame:
    """Per cohort, the change of every report metric from the previous snapshot to the latest.

    ``history`` holds report rows of several run dates (``collection_date``),
    one row per date and cohort.  The latest date and the one before it are
    scalar subqueries, so only those two snapshots are read further and no
    rows pass through the driver.  The snapshots are matched on cohort with a
    full outer join: a cohort in only one of them keeps a row whose changes
    are NULL, and ``presence`` says which snapshot holds it.  Counts change
    by plain subtraction; shares are rounded like the report itself.
    """
    latest = history.agg(F.max("collection_date")).scalar()
    previous = history.where(F.col("collection_date") < latest).agg(F.max("collection_date")).scalar()

    def snapshot(date: Column, side: str) -> DataFrame:
        return history.where(F.col("collection_date") == date).select(
            F.col("cohort").alias(f"cohort_{side}"), *[F.col(m).alias(f"{m}_{side}") for m in HISTORY_METRICS]
        )

    now, before = snapshot(latest, "latest"), snapshot(previous, "previous")
    joined = now.join(before, now["cohort_latest"] == before["cohort_previous"], "full")

    def change(m: str) -> Column:
        diff = F.col(f"{m}_latest") - F.col(f"{m}_previous")
        return (round_half_even(diff) if m.startswith("pct_") else diff).alias(f"{m}_change")

    presence = (
        F.when(F.col("cohort_latest").isNull(), "only_previous")
        .when(F.col("cohort_previous").isNull(), "only_latest")
        .otherwise("both")
    )
    return joined.select(
        F.coalesce("cohort_latest", "cohort_previous").alias("cohort"),
        latest.alias("date_latest"),
        previous.alias("date_previous"),
        presence.alias("presence"),
        *[change(m) for m in HISTORY_METRICS],
    )
