"""The daily sales recap: current rows, restatements, load quality and trading series.

The nightly recap job re-sends rows: exact copies, and restatements of a
(store, outlet, day, paid flag) key with a later ``recap_at`` and a new count.
The current recap keeps, per key, the row greatest by
(recap_at, trx_count, sales_amount) with NULLs lowest.  That rule is a
maximum, so it is computed with a ``max(struct(...))`` aggregate instead of a
window over the key, and merging batches in any order, or replaying a batch,
gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.numeric import round_half_even
from cohortlens.session import dealt_by

RECAP_KEY = ["store_id", "outlet_id", "sales_date", "is_paid"]
RECAP_COLUMNS = ["store_id", "outlet_id", "sales_date", "is_paid", "trx_count", "sales_amount", "recap_at"]
LOCAL_OFFSET_SECONDS = 7 * 3600  # the recap's local calendar is UTC+7


def keyed_rows(sales: DataFrame) -> DataFrame:
    """Recap rows that have a full key (store, day and paid flag)."""
    return sales.where(
        F.col("store_id").isNotNull() & F.col("sales_date").isNotNull() & F.col("is_paid").isNotNull()
    )


def latest_version(rows: DataFrame) -> DataFrame:
    """Per recap key, the row greatest by (recap_at, trx_count, sales_amount), NULLs lowest.

    A NULL outlet is a key value of its own.  Exact copies collapse.  Nearly all
    keys are distinct, so rows are dealt out before they are sorted, not after.
    """
    best = F.max(F.struct("recap_at", "trx_count", "sales_amount")).alias("v")
    return dealt_by(rows, "store_id", "sales_date").groupBy(*RECAP_KEY).agg(best).select(
        *RECAP_KEY, "v.trx_count", "v.sales_amount", "v.recap_at"
    )


def current_recap(sales: DataFrame) -> DataFrame:
    """The current recap table: one row per key holding its latest restatement."""
    return latest_version(keyed_rows(sales).select(*RECAP_COLUMNS))


def merge_recap(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new recap rows into a current table; idempotent and order-free."""
    return latest_version(target.select(*RECAP_COLUMNS).unionByName(keyed_rows(updates).select(*RECAP_COLUMNS)))


def current_paid_rows(sales: DataFrame) -> DataFrame:
    """Current recap rows of paid orders."""
    return current_recap(sales.where(F.col("is_paid") == 1))


def restated_keys(sales: DataFrame) -> DataFrame:
    """Recap keys whose count was restated, with the first and last reported counts.

    A key qualifies when its rows hold at least two distinct counts, NULL
    being a value.  ``versions`` counts distinct rows; ``first_count`` is
    the count of the row least by (recap_at, trx_count), ``last_count`` that
    of the row the current recap keeps.  Rows are deduplicated first, so a
    key's group holds its versions, not its copies.
    """
    versions = keyed_rows(sales).select(*RECAP_COLUMNS).distinct()
    per_key = versions.groupBy(*RECAP_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        (F.count_distinct("trx_count") + F.max(F.col("trx_count").isNull().cast("int"))).alias("counts"),
        F.min(F.struct("recap_at", "trx_count")).alias("first"),
        F.max(F.struct("recap_at", "trx_count", "sales_amount")).alias("last"),
    )
    return per_key.where(F.col("counts") >= 2).select(
        *RECAP_KEY,
        "versions",
        F.col("first.trx_count").alias("first_count"),
        F.col("last.trx_count").alias("last_count"),
    )


def paid_keyed_raw(sales: DataFrame) -> DataFrame:
    """Raw paid recap rows with a store and a day."""
    return sales.where(
        (F.col("is_paid") == 1) & F.col("store_id").isNotNull() & F.col("sales_date").isNotNull()
    )


def duplicate_store_days(sales: DataFrame) -> DataFrame:
    """Store-days with several paid recap rows: rows, distinct outlets, exact copies.

    Three aggregates (per distinct row, per outlet, per store-day) replace
    distinct counts.  All work on rows dealt by store and day, so rows move
    once and the franchise store is spread by its days.
    """
    per_row = dealt_by(paid_keyed_raw(sales), "store_id", "sales_date").groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("n"))
    per_outlet = per_row.groupBy("store_id", "sales_date", "outlet_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return (
        per_outlet.groupBy("store_id", "sales_date")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("outlet_id").alias("outlets"),
            F.sum("distinct_rows").alias("distinct_rows"),
        )
        .where(F.col("rows") > 1)
        .select(
            "store_id",
            "sales_date",
            F.col("rows").cast("bigint").alias("rows"),
            "outlets",
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
        )
    )


def orphan_rows(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per day, recap rows (paid or not) naming stores absent from the directory."""
    rows = sales.where(F.col("store_id").isNotNull() & F.col("sales_date").isNotNull())
    orphans = rows.join(stores.select(F.col("id").alias("store_id")), "store_id", "left_anti")
    return orphans.groupBy("sales_date").agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("store_id").alias("orphan_stores")
    )


def local_recap_day(recap_at: str = "recap_at") -> Column:
    """Calendar day of the recap time in local time (UTC+7), independent of the session zone."""
    return F.date_from_unix_date(
        F.floor((F.unix_seconds(F.col(recap_at)) + LOCAL_OFFSET_SECONDS) / 86400).cast("int")
    )


def recap_lag_days() -> Column:
    return F.datediff(local_recap_day(), F.col("sales_date"))


def recap_lag_distribution(sales: DataFrame) -> DataFrame:
    """Number of recap rows by days between the sales day and the local recap day."""
    return (
        sales.where(F.col("sales_date").isNotNull())
        .groupBy(recap_lag_days().alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def outlet_activity(current_paid: DataFrame) -> DataFrame:
    """Per outlet: trading days, paid transactions, first and last day with a row."""
    return (
        current_paid.where(F.col("outlet_id").isNotNull())
        .groupBy("store_id", "outlet_id")
        .agg(
            F.count_distinct(F.when(F.col("trx_count") > 0, F.col("sales_date"))).cast("int").alias("trading_days"),
            F.coalesce(F.sum("trx_count"), F.lit(0)).alias("total_trx"),
            F.min("sales_date").alias("first_day"),
            F.max("sales_date").alias("last_day"),
        )
    )


def weekly_active_stores(current_paid: DataFrame) -> DataFrame:
    """Per Monday-started week: trading stores, paid transactions and paid rows."""
    return (
        current_paid.groupBy(F.date_trunc("week", "sales_date").cast("date").alias("week_start"))
        .agg(
            F.count_distinct(F.when(F.col("trx_count") > 0, F.col("store_id"))).alias("trading_stores"),
            F.sum("trx_count").alias("total_trx"),
            F.count(F.lit(1)).alias("paid_rows"),
        )
    )


def store_day_totals(current_paid: DataFrame) -> DataFrame:
    """T(store, day): paid transactions over all outlets (NULL as 0) and outlet rows."""
    return current_paid.groupBy("store_id", "sales_date").agg(
        F.sum(F.coalesce("trx_count", F.lit(0))).alias("paid_trx"),
        F.count(F.lit(1)).alias("outlets"),
    )


def low_sales_streaks(
    current_paid: DataFrame, first: dt.date, last: dt.date, low_sales_max: int = 8
) -> DataFrame:
    """Longest run of consecutive low-sales days per store within [first, last].

    A day is low when T <= ``low_sales_max``, days without rows included.  Only
    busy days break a run, so runs are the gaps between consecutive busy
    days (with sentinels just outside the range); the window per store holds
    its busy days only, at most one row per calendar day.
    """
    in_range = current_paid.where((F.col("sales_date") >= F.lit(first)) & (F.col("sales_date") <= F.lit(last)))
    totals = store_day_totals(in_range)
    stores_in_range = totals.select("store_id").distinct()
    busy = totals.where(F.col("paid_trx") > low_sales_max).select("store_id", "sales_date")
    sentinels = stores_in_range.select(
        "store_id",
        F.explode(F.array(F.lit(first - dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=1)))).alias(
            "sales_date"
        ),
    )
    marks = busy.unionByName(sentinels)
    w = Window.partitionBy("store_id").orderBy("sales_date")
    gaps = marks.select(
        "store_id",
        (F.datediff(F.lead("sales_date").over(w), F.col("sales_date")) - 1).alias("gap"),
        F.date_add("sales_date", 1).alias("start"),
    ).where(F.col("gap").isNotNull())
    best = gaps.groupBy("store_id").agg(F.min(F.struct((-F.col("gap")).alias("neg"), "start")).alias("b"))
    longest = (-F.col("b.neg")).cast("int")
    return best.select(
        "store_id",
        longest.alias("longest_low_streak"),
        F.when(longest > 0, F.col("b.start")).alias("streak_start"),
    )


def trx_anomaly_days(current_paid: DataFrame, last_day: Column | dt.date, window_days: int = 28) -> DataFrame:
    """Store-days more than three standard deviations from the trailing 28-day mean.

    Each store's daily totals are zero-filled from its first day with a
    current paid row through ``last_day`` (a date, or a scalar-subquery
    column such as the recap's latest sales day); the statistics cover the
    28 days before each day, with the population standard deviation.

    The dense series is generated per store with ``explode(sequence())``.
    Trailing sums come from running sums of T and T^2 (an incremental
    window frame) differenced with ``lag``, rather than from a sliding frame
    that Spark would re-aggregate for every row; the variance is computed
    from exact integer sums, ``(n * sum(T^2) - sum(T)^2) / n^2``.
    """
    totals = store_day_totals(current_paid).select("store_id", "sales_date", F.col("paid_trx").alias("t"))
    end = F.lit(last_day) if isinstance(last_day, dt.date) else last_day
    firsts = totals.groupBy("store_id").agg(F.min("sales_date").alias("first_day")).withColumn("last_day", end)
    dense = firsts.select(
        "store_id", "first_day", F.explode(F.sequence("first_day", "last_day")).alias("sales_date")
    )
    series = dense.join(totals, ["store_id", "sales_date"], "left").withColumn("t", F.coalesce("t", F.lit(0)))
    order = Window.partitionBy("store_id").orderBy("sales_date")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = series.select(
        "store_id",
        "first_day",
        "sales_date",
        "t",
        F.sum("t").over(running).alias("s1"),
        F.sum(F.col("t") * F.col("t")).over(running).alias("s2"),
    )
    n = window_days
    trailing = cum.select(
        "store_id",
        "first_day",
        "sales_date",
        "t",
        (F.lag("s1", 1).over(order) - F.coalesce(F.lag("s1", n + 1).over(order), F.lit(0))).alias("w1"),
        (F.lag("s2", 1).over(order) - F.coalesce(F.lag("s2", n + 1).over(order), F.lit(0))).alias("w2"),
    ).where(F.datediff("sales_date", "first_day") >= n)
    scaled_var = F.lit(n) * F.col("w2") - F.col("w1") * F.col("w1")
    stats = trailing.select(
        "store_id",
        "sales_date",
        "t",
        (F.col("w1") / F.lit(float(n))).alias("m"),
        (F.sqrt(scaled_var.cast("double")) / F.lit(float(n))).alias("sd"),
        scaled_var.alias("scaled_var"),
    )
    return stats.where(
        (F.col("scaled_var") > 0) & (F.abs(F.col("t") - F.col("m")) > 3 * F.col("sd"))
    ).select(
        "store_id",
        "sales_date",
        F.col("t").cast("bigint").alias("trx_total"),
        F.col("m").alias("trailing_mean"),
        F.col("sd").alias("trailing_sd"),
    )


def cohort_members(prepared: DataFrame) -> DataFrame:
    """Distinct (cohort, store_id) pairs of the roster with both present."""
    return (
        prepared.where(F.col("cohort").isNotNull() & F.col("store_id").isNotNull())
        .select("cohort", "store_id")
        .distinct()
    )


def cohort_monthly_trx(prepared: DataFrame, current_paid: DataFrame) -> DataFrame:
    """Paid transactions and trading member stores per cohort and calendar month."""
    per_store_month = (
        store_day_totals(current_paid)
        .groupBy("store_id", F.date_format("sales_date", "yyyy-MM").alias("month"))
        .agg(F.sum("paid_trx").alias("trx"), F.max((F.col("paid_trx") > 0).cast("int")).alias("traded"))
    )
    return (
        cohort_members(prepared)
        .join(per_store_month, "store_id")
        .groupBy("cohort", "month")
        .agg(F.sum("traded").cast("bigint").alias("trading_stores"), F.sum("trx").cast("bigint").alias("total_trx"))
    )


def cohort_retention_weekly(
    prepared: DataFrame, current_paid: DataFrame, last: dt.date, low_sales_max: int = 8
) -> DataFrame:
    """Share of each monthly cohort's stores trading above the low threshold per week.

    Week w covers the 7 days from the cohort month's first day plus 7w;
    only weeks ending on or before ``last`` are reported, retained or not.
    The percentage of a cohort without stores is NULL.
    """
    from cohortlens.functions.dates import is_month_label

    start = F.to_date("cohort", "yyyy-MM").alias("cohort_start")
    monthly = prepared.where(is_month_label("cohort"))
    members = cohort_members(monthly).select("cohort", "store_id", start)
    # Counted from all rows of a cohort, so one whose rows all lack a store id has size 0.
    sizes = monthly.select("cohort", "store_id").distinct().groupBy("cohort", start).agg(F.count("store_id").alias("cohort_size"))
    n_weeks = F.floor((F.datediff(F.lit(last), F.col("cohort_start")) + 1) / 7).cast("int")
    weeks = sizes.where(n_weeks >= 1).select(
        "cohort", "cohort_size", F.explode(F.sequence(F.lit(0), n_weeks - 1)).alias("week_index")
    )
    busy = (
        store_day_totals(current_paid.where(F.col("sales_date") <= F.lit(last)))
        .where(F.col("paid_trx") > low_sales_max)
        .select("store_id", "sales_date")
    )
    retained = (
        members.join(busy, "store_id")
        .where(F.col("sales_date") >= F.col("cohort_start"))
        .select("cohort", "store_id", F.floor(F.datediff("sales_date", "cohort_start") / 7).cast("int").alias("week_index"))
        .distinct()
        .groupBy("cohort", "week_index")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    return weeks.join(retained, ["cohort", "week_index"], "left").select(
        "cohort",
        "week_index",
        "cohort_size",
        F.coalesce("retained", F.lit(0)).alias("retained"),
        F.when(
            F.col("cohort_size") > 0,
            round_half_even(F.coalesce("retained", F.lit(0)) / F.nullif("cohort_size", F.lit(0)) * F.lit(100.0)),
        ).alias("retention_pct"),
    )


def roster_without_sales(prepared: DataFrame, sales: DataFrame) -> DataFrame:
    """Per cohort: member stores and those that never had a paid transaction; 0 and 0 for a cohort without store ids."""
    traded = (
        sales.where((F.col("is_paid") == 1) & (F.col("trx_count") > 0) & F.col("store_id").isNotNull())
        .select("store_id")
        .distinct()
        .withColumn("traded", F.lit(1))
    )
    return (
        prepared.where(F.col("cohort").isNotNull())
        .select("cohort", "store_id")
        .distinct()
        .join(traded, "store_id", "left")
        .groupBy("cohort")
        .agg(
            F.count("store_id").alias("merchants"),
            F.count_if(F.col("store_id").isNotNull() & F.col("traded").isNull()).alias("never_traded"),
        )
    )
