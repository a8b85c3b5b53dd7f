"""Paid sales, the merchant x day grid and 8-day activity classification.

A merchant trades "actively" when, over the window ending on the run date,
fewer than ``inactive_min_low_days`` of its daily entries are low-sales days.
Days without paid sales count as low days with zero transactions.

Scale notes.  The recap is by far the largest table and is skewed (one
franchise store can hold a tenth of all rows).  Filters on ``is_paid`` and
``sales_date`` are literals, so they reach the Parquet scan and prune date
partitions.  Per-merchant statistics are computed by a single
``groupBy(url_id)`` whose per-day sums are combined map-side before the
shuffle, so a hot merchant never sends its raw rows to one task; the roster
semi join and that aggregate share one hash partitioning on ``url_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_OPTIONS, ReportOptions
from cohortlens.functions.numeric import round_half_even
from cohortlens.sources.schemas import DAY_COLUMNS

SUMMARY_ROSTER_COLUMNS = [
    "period",
    "invoice_no",
    "billing_no",
    "store_id",
    "data_channel",
    "payment_date",
    "note",
    "expire_date",
    "activated_date",
    "product_count",
    "onboard_month",
    "cohort",
]


def paid_rows(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Paid recap rows of known store ids from ``start`` to ``end`` (both ends inclusive)."""
    return sales.where(
        (F.col("is_paid") == 1)
        & (F.col("sales_date") >= F.lit(start))
        & (F.col("sales_date") <= F.lit(end))
        & F.col("store_id").isNotNull()
    )


#: Parts that the rows of one store are spread over when they are joined with the roster.
STORE_PARTS = 16


def paid_sales_between(
    sales: DataFrame, stores: DataFrame, prepared: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Paid rows of roster stores from ``start`` to ``end``, labelled with the store's current slug.

    A row qualifies when its store id is the non-NULL store id of some
    roster row (rows without a slug included).  Every qualifying row is kept
    as it is, nothing summed; the slug comes from the store directory and is
    NULL for stores it does not know.

    Roster ids and slugs make one small lookup table, which is repeated for
    each of ``STORE_PARTS`` parts of a store; the outlet decides a row's part.
    So the rows of a franchise store with thousands of outlets go to many
    tasks, and the sales are shuffled once.
    """
    part = F.pmod(F.xxhash64("outlet_id", "sales_date"), F.lit(STORE_PARTS)).cast("int")
    rows = paid_rows(sales, start, end).withColumn("part", part)
    roster_ids = prepared.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    directory = stores.select(F.col("id").alias("store_id"), "url_id")
    lookup = roster_ids.join(directory, "store_id", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(STORE_PARTS - 1)))
    )
    return rows.join(lookup, ["store_id", "part"]).select("url_id", "sales_date", "trx_count")


def paid_sales(
    sales: DataFrame,
    stores: DataFrame,
    prepared: DataFrame,
    as_of: dt.date,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """``paid_sales_between`` for the activity window of ``as_of`` (both ends inclusive)."""
    return paid_sales_between(sales, stores, prepared, *options.window(as_of))


def roster_slugs(prepared: DataFrame) -> DataFrame:
    """Distinct non-NULL slugs of the roster; slugs compare exactly."""
    return prepared.where(F.col("url_id").isNotNull()).select("url_id").distinct()


def date_spine(
    prepared: DataFrame, as_of: dt.date, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Every roster slug crossed with every day of the window.

    The days are generated per slug with ``explode(sequence())``, a narrow
    transformation: no cross join and no shuffle beyond the slug distinct.
    """
    start, end = options.window(as_of)
    return roster_slugs(prepared).select(
        "url_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("sales_date")
    )


def daily_activity(
    spine: DataFrame, paid: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Zero-filled daily series with a low-sales flag.

    One row for each paid row on a spine merchant-day, or one with 0 if there is
    none.  Several rows of one merchant-day stay separate; NULL counts become 0
    and negative corrections are kept.

    Equal rows are counted before the join and repeated after it.  So the sales
    are read once, and a merchant-day of thousands of outlets reaches the join
    as one row per different count.
    """
    counted = paid.groupBy("url_id", "sales_date", F.coalesce("trx_count", F.lit(0)).alias("trx_count")).agg(F.count(F.lit(1)).alias("rows"))
    filled = spine.join(counted, ["url_id", "sales_date"], "left").select(
        "url_id",
        "sales_date",
        F.coalesce("trx_count", F.lit(0)).cast("bigint").alias("trx_count"),
        F.explode(F.sequence(F.lit(1), F.coalesce("rows", F.lit(1)))).alias("row"),
    )
    return filled.drop("row").withColumn("flag_low_sales", (F.col("trx_count") <= options.low_sales_max).cast("int"))


def _day_aggregates(days: list[dt.date], options: ReportOptions) -> list[Column]:
    trx = F.coalesce(F.col("trx_count"), F.lit(0))
    aggs = []
    for i, d in enumerate(days, start=1):
        on_day = F.col("sales_date") == F.lit(d)
        aggs += [
            F.sum(F.when(on_day, trx)).alias(f"_trx_{i}"),
            F.count(F.when(on_day, F.lit(1))).alias(f"_rows_{i}"),
            F.count(F.when(on_day & (trx <= options.low_sales_max), F.lit(1))).alias(f"_low_{i}"),
        ]
    return aggs


def activity_stats(
    prepared: DataFrame,
    paid: DataFrame,
    as_of: dt.date,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Per roster slug: ``day_1..day_8``, ``low_days``, ``avg_trx`` and ``status``.

    Without ``sum_duplicate_days`` every paid row of a day is its own entry:
    it is flagged and averaged separately, and a day without rows is one
    zero entry, so ``low_days`` can exceed the window length.  With it, each
    day is one entry holding the day's total.  ``day_i`` always holds the
    day's total.  ``avg_trx`` is rounded to 2 decimals, ties to even.
    """
    days = options.window_days(as_of)
    n = len(days)
    slugs = roster_slugs(prepared)
    # Summed before the join: rows of one slug are combined in every task first.
    per_slug = paid.groupBy("url_id").agg(*_day_aggregates(days, options))
    joined = slugs.join(per_slug, "url_id", "left")

    day_totals = [F.coalesce(F.col(f"_trx_{i}"), F.lit(0)).cast("bigint") for i in range(1, n + 1)]
    if options.sum_duplicate_days:
        entries = [F.lit(1) for _ in range(n)]
        lows = [(t <= options.low_sales_max).cast("bigint") for t in day_totals]
    else:
        rows = [F.coalesce(F.col(f"_rows_{i}"), F.lit(0)) for i in range(1, n + 1)]
        entries = [F.greatest(r, F.lit(1)) for r in rows]
        zero_low = 1 if 0 <= options.low_sales_max else 0
        lows = [
            F.when(r == 0, F.lit(zero_low)).otherwise(F.col(f"_low_{i}")).cast("bigint")
            for i, r in enumerate(rows, start=1)
        ]
    total = sum(day_totals[1:], day_totals[0])
    n_entries = sum(entries[1:], entries[0])
    low_days = sum(lows[1:], lows[0])
    stats = joined.select(
        "url_id",
        *[t.alias(f"day_{i}") for i, t in enumerate(day_totals, start=1)],
        low_days.cast("bigint").alias("low_days"),
        round_half_even(total / n_entries).alias("avg_trx"),
    )
    return stats.withColumn(
        "status",
        F.when(F.col("low_days") >= options.inactive_min_low_days, "Non active").otherwise("Active"),
    )


def activity_stats_from_daily(
    daily: DataFrame, as_of: dt.date, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """The per-slug statistics of ``activity_stats``, computed from a daily series.

    ``daily`` is the zero-filled series of ``daily_activity`` (one row per
    paid row, or one zero row per empty day).  Jobs use this on the written
    series, so the summary derives from the same snapshot as the series.
    One map-side-combined aggregate per slug.
    """
    days = options.window_days(as_of)
    trx = F.col("trx_count")
    sums = [F.sum(F.when(F.col("sales_date") == F.lit(d), trx)).alias(f"_d{i}") for i, d in enumerate(days, 1)]
    per_slug = daily.groupBy("url_id").agg(
        *sums,
        F.sum("flag_low_sales").alias("_low"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(trx).alias("_total"),
    )
    day_totals = [F.coalesce(F.col(f"_d{i}"), F.lit(0)).cast("bigint") for i in range(1, len(days) + 1)]
    if options.sum_duplicate_days:
        low = sum(((t <= options.low_sales_max).cast("bigint") for t in day_totals[1:]),
                  (day_totals[0] <= options.low_sales_max).cast("bigint"))
        mean = F.col("_total") / F.lit(float(len(days)))
    else:
        low = F.col("_low").cast("bigint")
        mean = F.col("_total") / F.col("_rows")
    return per_slug.select(
        "url_id",
        *[t.alias(f"day_{i}") for i, t in enumerate(day_totals, 1)],
        low.alias("low_days"),
        round_half_even(mean).alias("avg_trx"),
        F.when(low >= options.inactive_min_low_days, "Non active").otherwise("Active").alias("status"),
    )


def activity_matrix(stats: DataFrame) -> DataFrame:
    """Merchant x day matrix of paid transactions, ``day_1`` the window's first day."""
    return stats.select("url_id", *DAY_COLUMNS)


def activity_status(stats: DataFrame) -> DataFrame:
    """Low-day count, mean daily transactions and Active / Non active status."""
    return stats.select("url_id", "low_days", "avg_trx", "status")


def merchant_summary(
    prepared: DataFrame, stats: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """One row per roster row with a slug: activity, status, product status, id flag.

    Repeated slugs give repeated rows, each with its own roster columns.
    ``status_product`` is 'Active' above ``product_active_min`` products and
    'Non active' otherwise, including an unknown count.  ``store_id_exists``
    only says whether the roster row carries an id.
    """
    extra = [c for c in prepared.columns if c not in SUMMARY_ROSTER_COLUMNS + ["url_id"]]
    rows = prepared.where(F.col("url_id").isNotNull())
    return rows.join(stats, "url_id", "left").select(
        "url_id",
        *DAY_COLUMNS,
        "low_days",
        "avg_trx",
        "status",
        *SUMMARY_ROSTER_COLUMNS,
        *extra,
        F.when(F.col("product_count") > options.product_active_min, "Active")
        .otherwise("Non active")
        .alias("status_product"),
        F.when(F.col("store_id").isNull(), "no").otherwise("yes").alias("store_id_exists"),
    )


def store_activity_status(
    stores: DataFrame,
    current_paid: DataFrame,
    as_of: dt.date,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """8-day status of every store in the directory from its daily totals.

    A day with total at most ``low_sales_max`` (or without rows) is low; the
    mean is the window total over the window length.  Stores without sales
    are included; sales of unknown stores are ignored.
    """
    days = options.window_days(as_of)
    n = len(days)
    in_window = paid_rows(current_paid, *options.window(as_of))
    per_day = in_window.groupBy("store_id", "sales_date").agg(
        F.sum(F.coalesce("trx_count", F.lit(0))).alias("t")
    )
    per_store = per_day.groupBy("store_id").agg(
        F.sum("t").alias("total"),
        F.count(F.lit(1)).alias("days_with_rows"),
        F.count_if(F.col("t") <= options.low_sales_max).alias("low_with_rows"),
    )
    directory = stores.select(F.col("id").alias("store_id"))
    # Days without rows have T = 0, which is low when 0 <= low_sales_max.
    zero_low = 1 if 0 <= options.low_sales_max else 0
    low_days = F.coalesce("low_with_rows", F.lit(0)) + (
        F.lit(n) - F.coalesce("days_with_rows", F.lit(0))
    ) * F.lit(zero_low)
    return directory.join(per_store, "store_id", "left").select(
        "store_id",
        low_days.cast("int").alias("low_days"),
        round_half_even(F.coalesce("total", F.lit(0)) / F.lit(float(n))).alias("avg_trx"),
        F.when(low_days >= options.inactive_min_low_days, "Non active").otherwise("Active").alias("status"),
    )
