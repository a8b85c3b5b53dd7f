"""Activity status over a range of run dates, as the daily job would have judged it.

Rather than running the 8-day classification once per run date, the paid
rows of the whole range (plus the lookback) are aggregated once per
(merchant, day), zero-filled on a dense merchant x day grid, and rolled up
with a trailing 8-row window per merchant.  Each merchant's window partition
holds one row per day of the range, whatever the volume of its sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.config import DEFAULT_OPTIONS, ReportOptions
from cohortlens.functions.aggregates import guarded_distinct
from cohortlens.functions.numeric import round_half_even
from cohortlens.operators.activity import roster_slugs
from cohortlens.operators.cohort import funnel_metrics
from cohortlens.sources.schemas import COHORT_REPORT_COLUMNS

#: What a judgement of a merchant on a run date consists of.
JUDGED = ["low_days", "avg_trx", "status"]


def status_timeline(
    prepared: DataFrame,
    paid: DataFrame,
    first: dt.date,
    last: dt.date,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Per roster slug and run date in [first, last]: low_days, avg_trx and status.

    ``paid`` holds the slug-labelled paid rows from ``first - lookback`` to
    ``last``.  Semantics equal the single-date classification for every run
    date, including ``sum_duplicate_days``.
    """
    lb = options.lookback_days
    start = first - dt.timedelta(days=lb)
    slugs = roster_slugs(prepared)
    trx = F.coalesce(F.col("trx_count"), F.lit(0))
    per_day = (
        paid.join(slugs, "url_id", "left_semi")
        .groupBy("url_id", "sales_date")
        .agg(
            F.sum(trx).alias("t"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(trx <= options.low_sales_max).alias("low"),
        )
    )
    grid = slugs.select("url_id", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("sales_date"))
    days = grid.join(per_day, ["url_id", "sales_date"], "left")
    t = F.coalesce(F.col("t"), F.lit(0))
    if options.sum_duplicate_days:
        entries, lows = F.lit(1), (t <= options.low_sales_max).cast("int")
    else:
        zero_low = 1 if 0 <= options.low_sales_max else 0
        entries = F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1))
        lows = F.when(F.col("n").isNull(), F.lit(zero_low)).otherwise(F.col("low"))
    w = Window.partitionBy("url_id").orderBy("sales_date").rowsBetween(-lb, 0)
    rolled = days.select(
        "url_id",
        F.col("sales_date").alias("as_of"),
        F.sum(lows).over(w).cast("bigint").alias("low_days"),
        (F.sum(t).over(w) / F.sum(entries).over(w)).alias("mean"),
    ).where(F.col("as_of") >= F.lit(first))
    return rolled.select(
        "url_id",
        "as_of",
        "low_days",
        round_half_even(F.col("mean")).alias("avg_trx"),
        F.when(F.col("low_days") >= options.inactive_min_low_days, "Non active").otherwise("Active").alias("status"),
    )


def changed_judgements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two timelines over the same merchants and dates that differ, with the values of both."""
    keys = ["url_id", "as_of"]
    old = before.select(*keys, *(F.col(c).alias(f"{c}_before") for c in JUDGED))
    new = after.select(*keys, *(F.col(c).alias(f"{c}_after") for c in JUDGED))
    is_same = F.lit(True)
    for c in JUDGED:
        is_same &= F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    return old.join(new, keys).where(~is_same).select(*keys, *(f"{c}_{side}" for c in JUDGED for side in ("before", "after")))


def status_changes(timeline: DataFrame) -> DataFrame:
    """Run dates on which a merchant's status differs from the day before."""
    w = Window.partitionBy("url_id").orderBy("as_of")
    prev = timeline.select(
        "url_id",
        "as_of",
        F.lag("status").over(w).alias("from_status"),
        F.lag("as_of").over(w).alias("prev_day"),
        F.col("status").alias("to_status"),
    )
    return prev.where(
        (F.col("prev_day") == F.date_sub("as_of", 1)) & (F.col("from_status") != F.col("to_status"))
    ).select("url_id", "as_of", "from_status", "to_status")


def reactivations(timeline: DataFrame) -> DataFrame:
    """Run dates on which a merchant turns Active again after a Non active run.

    ``inactive_days`` is the length of the Non active run just before, counted
    within the timeline's range (a run that started before the range is
    counted from the range's first day).  Runs are numbered by a running
    count of status changes per merchant; each merchant's window holds one
    row per run date.
    """
    w = Window.partitionBy("url_id").orderBy("as_of")
    changed = timeline.select(
        "url_id",
        "as_of",
        "status",
        F.coalesce((F.lag("status").over(w) != F.col("status")).cast("int"), F.lit(0)).alias("change"),
    )
    runs = changed.withColumn("run", F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    lengths = runs.groupBy("url_id", "run").agg(
        F.min("as_of").alias("start"), F.count(F.lit(1)).alias("days"), F.first("status").alias("status")
    )
    previous = lengths.select(
        "url_id",
        (F.col("run") + 1).alias("run"),
        F.col("days").alias("inactive_days"),
        F.col("status").alias("previous_status"),
    )
    return (
        lengths.where(F.col("status") == "Active")
        .join(previous, ["url_id", "run"])
        .where(F.col("previous_status") == "Non active")
        .select("url_id", F.col("start").alias("as_of"), F.col("inactive_days").cast("int").alias("inactive_days"))
    )


def first_active_day(timeline: DataFrame) -> DataFrame:
    """Per merchant: first run date with status 'Active' and the number of such dates."""
    active = F.col("status") == "Active"
    return timeline.groupBy("url_id").agg(
        F.min(F.when(active, F.col("as_of"))).alias("first_active"),
        F.count_if(active).cast("int").alias("active_days"),
    )


def _summary_by_date(prepared: DataFrame, timeline: DataFrame, options: ReportOptions) -> DataFrame:
    rows = prepared.where(F.col("url_id").isNotNull() & F.col("cohort").isNotNull())
    return rows.join(timeline.select("url_id", "as_of", "status"), "url_id")


def cohort_activity_trend(
    prepared: DataFrame, timeline: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Acquired, active and active share per run date and cohort."""
    store_key = "url_id" if options.count_by_slug else "store_id"
    acquired = (
        prepared.where(F.col("url_id").isNotNull() & F.col("cohort").isNotNull())
        .groupBy("cohort")
        .agg(F.count_distinct("url_id").alias("acquired"))
    )
    active = (
        _summary_by_date(prepared, timeline, options)
        .groupBy("as_of", "cohort")
        .agg(guarded_distinct(store_key, "status = 'Active'", options.empty_as_zero).alias("active"))
    )
    return active.join(acquired, "cohort").select(
        "as_of",
        "cohort",
        "acquired",
        "active",
        round_half_even(F.col("active") / F.col("acquired") * F.lit(100.0)).alias("pct_active"),
    )


def report_history(
    prepared: DataFrame, timeline: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """The cohort report for every run date of the timeline, in one plan.

    Metrics that do not depend on the run date (onboarding, product status,
    ids) are aggregated once per cohort; active and non active per run date
    and cohort.  The two are joined on the cohort.
    """
    store_key = "url_id" if options.count_by_slug else "store_id"
    z = options.empty_as_zero
    rows = prepared.where(F.col("url_id").isNotNull() & F.col("cohort").isNotNull()).withColumn(
        "status_product",
        F.when(F.col("product_count") > options.product_active_min, "Active").otherwise("Non active"),
    )
    static_names = {
        "acquired",
        "support_onboard",
        "regular_onboard",
        "late_onboard",
        "self_onboard",
        "active_by_product",
        "non_active_by_product",
        "not_found",
    }
    static = rows.groupBy("cohort").agg(
        *[c.alias(n) for n, c in funnel_metrics(options).items() if n in static_names]
    )
    dynamic = (
        _summary_by_date(prepared, timeline, options)
        .groupBy("as_of", "cohort")
        .agg(
            guarded_distinct(store_key, "status = 'Active'", z).alias("active"),
            guarded_distinct(store_key, "status = 'Non active'", z).alias("non_active"),
        )
    )
    total = F.col("support_onboard") + F.col("self_onboard")
    return dynamic.join(static, "cohort").select(
        F.col("as_of").alias("collection_date"),
        "cohort",
        "acquired",
        total.alias("total_onboard"),
        "support_onboard",
        "regular_onboard",
        "late_onboard",
        "self_onboard",
        (F.col("acquired") - total).alias("not_onboarded"),
        "active",
        "non_active",
        "active_by_product",
        "non_active_by_product",
        "not_found",
        round_half_even(F.col("support_onboard") / F.col("acquired") * F.lit(100.0)).alias("pct_onboard"),
        round_half_even(F.col("active") / F.col("acquired") * F.lit(100.0)).alias("pct_active"),
    ).select(*COHORT_REPORT_COLUMNS)
