"""The streaming jobs over the recap and payments feeds.

Each job takes a streaming DataFrame, a target folder and a checkpoint
folder, processes what is available and returns the target as a batch
DataFrame.  Run them with a continuous trigger in production; the
``availableNow`` trigger used here processes the backlog and stops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_OPTIONS, ReportOptions
from cohortlens.functions.numeric import round_half_even
from cohortlens.operators import recap, subscriptions
from cohortlens.plans.recap_merge import merge_into, read_current
from cohortlens.sources import sinks
from cohortlens.streaming.io import bucket, merge_by_key, run_to_completion

DAY_TOTALS = "store_id long, sales_date date, paid_trx long, outlets long"
DAY_STATS = "url_id string, sales_date date, n long, low long, t long, batch long, turn int"


def recap_current(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep the current recap table up to date, merging each micro-batch by key.

    Late rows, even weeks late, replace older versions of their key; the
    merge is a maximum, so batch order and replays do not matter.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, batch, target)

    run_to_completion(stream, checkpoint, "append", merge, "recap_current")
    return sinks.read_parquet_or_empty(spark, target, stream.schema).select(*recap.RECAP_COLUMNS)


def _merge_day_totals(spark: SparkSession, batch: DataFrame, current_path: str, target: str) -> None:
    """Merge recap rows into the current recap, then recompute the totals of the days that they touch.

    A restatement so replaces its earlier version, and a re-sent copy adds nothing.
    """
    merge_into(spark, batch, current_path)
    current = read_current(spark, current_path)
    if current is None:
        return
    current = current.where(sinks.in_partitions_of(recap.keyed_rows(batch), "sales_date"))
    totals = recap.store_day_totals(current.where(F.col("is_paid") == 1)).select("store_id", "paid_trx", "outlets", "sales_date")
    sinks.replace_partitions(totals.checkpoint(eager=True), target, totals.columns, "sales_date")


def store_day_totals(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Paid transactions and outlet rows per store and day, over current recap rows, which are kept beside the totals."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_day_totals(spark, batch, f"{target}_current_recap", target)

    run_to_completion(stream, checkpoint, "append", merge, "store_day_totals")
    return sinks.read_parquet_or_empty(spark, target, DAY_TOTALS).select("store_id", "sales_date", "paid_trx", "outlets")


def late_arrivals(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Rows, late rows (lag over one day) and longest lag per sales day.

    A streaming aggregate keyed by day: state is one row per calendar day,
    so it stays small however late rows arrive.
    """
    lag = recap.recap_lag_days()
    agg = (
        stream.where(F.col("sales_date").isNotNull())
        .groupBy("sales_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > 1).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_to_completion(agg, checkpoint, "complete", write, "late_arrivals")
    return sinks.read_parquet_or_empty(spark, target, agg.schema)


def recap_load_hourly(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Rows written and paid transactions per one-hour tumbling window of recap time (UTC)."""
    agg = stream.groupBy(F.window("recap_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("is_paid") == 1, F.col("trx_count"))), F.lit(0)).alias("paid_trx"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("hour_start"), "rows", "paid_trx").write.mode("overwrite").parquet(target)

    run_to_completion(agg, checkpoint, "complete", write, "recap_load_hourly")
    return sinks.read_parquet_or_empty(spark, target, "hour_start timestamp, rows long, paid_trx long")


def daily_revenue(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Invoices and invoiced amount per payment day, each invoice counted once.

    Streaming deduplication on the invoice id remembers every id seen, so a
    copy arriving days later adds nothing; the aggregate then keys on the day.
    """
    agg = (
        stream.dropDuplicates(["invoice_id"])
        .where(F.col("paid_date").isNotNull())
        .groupBy("paid_date")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("month", F.date_format("paid_date", "yyyy-MM"))
        merge_by_key(spark, changes, target, ["paid_date"], "month")

    run_to_completion(agg, checkpoint, "update", write, "daily_revenue")
    return sinks.read_parquet_or_empty(spark, target, agg.schema).select("paid_date", "invoices", "amount")


def first_payments(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, buckets: int = 16) -> DataFrame:
    """Each store's first payment (earliest date, then smallest invoice id), as invoices arrive.

    A streaming ``min(struct)`` per store: a late invoice with an earlier
    date replaces the store's first payment, and copies change nothing.
    Changed stores are merged into a target partitioned by store bucket.
    """
    agg = (
        stream.where(F.col("store_id").isNotNull() & F.col("paid_date").isNotNull())
        .groupBy("store_id")
        .agg(F.min(F.struct("paid_date", "invoice_id", "invoice_no", "plan_code", "channel_code")).alias("f"))
        .select(
            "store_id", "f.invoice_id", "f.invoice_no", "f.paid_date", "f.plan_code", "f.channel_code"
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(spark, batch.withColumn("bucket", bucket("store_id", buckets)), target, ["store_id"], "bucket")

    run_to_completion(agg, checkpoint, "update", write, "first_payments")
    return sinks.read_parquet_or_empty(spark, target, agg.schema).select(
        "store_id", "invoice_id", "invoice_no", "paid_date", "plan_code", "channel_code"
    )


def unstarted_payers(
    spark: SparkSession,
    payments: DataFrame,
    sales: DataFrame,
    target: str,
    checkpoint: str,
    since: dt.date,
    until: dt.date,
    days: int = 7,
) -> DataFrame:
    """Newly paying stores without a paid sale by their deadline, from both feeds in any arrival order.

    The feeds run as one stream, so one checkpoint holds the progress of both.
    Two tables beside the target hold what arrived: the earliest payment of each
    store in each micro-batch, and paid transactions per store and day.  A replayed
    batch replaces its own part, and the first payment is the least of all parts,
    so any order gives the same result and nothing older is ever rewritten.
    The alerts follow from them: a late sale withdraws an alert, a restatement
    to 0 brings it back, and an earlier payment moves its deadline.  Sales
    outside the watched span are left out from the start.
    """
    watched = sales.where((F.col("is_paid") == 1) & (F.col("sales_date") >= F.lit(since)) & (F.col("sales_date") <= F.lit(until)))
    both = payments.select(F.struct(*payments.columns).alias("payment")).unionByName(
        watched.select(F.struct(*watched.columns).alias("sale")), allowMissingColumns=True
    )
    first_path, totals_path = f"{target}_first_payments", f"{target}_day_totals"

    def update(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("payment").isNotNull()).select("payment.*")
        earliest = subscriptions.first_payments(arrived).withColumn("batch", F.lit(batch_id))
        sinks.replace_partitions(earliest, first_path, earliest.columns, "batch")
        _merge_day_totals(spark, batch.where(F.col("sale").isNotNull()).select("sale.*"), f"{target}_current_recap", totals_path)
        first = subscriptions.first_payments(sinks.read_parquet_or_empty(spark, first_path, earliest.schema))
        totals = sinks.read_parquet_or_empty(spark, totals_path, DAY_TOTALS)
        sinks.overwrite(subscriptions.unstarted_payers(first, totals, since, until, days), target)

    run_to_completion(both, checkpoint, "append", update, "unstarted_payers")
    return sinks.read_parquet_or_empty(
        spark, target, "store_id long, paid_date date, deadline date, invoice_no string, channel_code string"
    )


def merchant_status(
    spark: SparkSession,
    stream: DataFrame,
    prepared: DataFrame,
    stores: DataFrame,
    target: str,
    checkpoint: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """8-day status of roster merchants for the latest sales day seen so far.

    The latest day never moves back, so days before its window never count
    again.  What is kept between micro-batches is one snapshot of row counts,
    low-row counts and totals per slug and day of the window, with a row
    without a slug for the latest sales day, which may have no row that counts.
    Two snapshots take turns: a batch adds its rows to the one before it and
    replaces the older one, so a replayed batch gives the same snapshot.
    """
    ids = prepared.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    directory = stores.where(F.col("url_id").isNotNull()).select(F.col("id").alias("store_id"), "url_id").join(ids, "store_id", "left_semi")
    trx = F.coalesce(F.col("trx_count"), F.lit(0))
    stats_path = f"{target}_day_stats"
    slugs = prepared.where(F.col("url_id").isNotNull()).select("url_id").distinct()

    def update(batch: DataFrame, batch_id: int) -> None:
        before = sinks.read_parquet_or_empty(spark, stats_path, DAY_STATS).where(F.col("batch") < batch_id)
        before = before.where(F.col("batch") == (before.agg(F.max("batch")).first()[0] or 0))
        days = [df.agg(F.max("sales_date")).first()[0] for df in (before, batch)]
        as_of = max((day for day in days if day is not None), default=None)
        if as_of is None:
            return
        start, _ = options.window(as_of)
        arrived = (
            batch.where((F.col("is_paid") == 1) & (F.col("sales_date") >= F.lit(start)))
            .join(directory, "store_id")
            .groupBy("url_id", "sales_date")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(trx <= options.low_sales_max).alias("low"), F.sum(trx).alias("t"))
        )
        latest = spark.range(1).select(F.lit(None).cast("string").alias("url_id"), F.lit(as_of).alias("sales_date"), *(F.lit(0).cast("long").alias(c) for c in ("n", "low", "t")))
        kept = before.where((F.col("sales_date") >= F.lit(start)) & F.col("url_id").isNotNull()).select(*arrived.columns)
        stats = (
            kept.unionByName(arrived).groupBy("url_id", "sales_date").agg(*(F.sum(c).alias(c) for c in ("n", "low", "t"))).unionByName(latest)
            .withColumns({"batch": F.lit(batch_id).cast("long"), "turn": F.lit(batch_id % 2)})
            .checkpoint(eager=True)
        )
        sinks.replace_partitions(stats, stats_path, stats.columns, "turn")
        status_for(slugs, stats, as_of, options).write.mode("overwrite").parquet(target)

    run_to_completion(stream, checkpoint, "append", update, "merchant_status")
    return sinks.read_parquet_or_empty(spark, target, "url_id string, low_days long, avg_trx double, status string")


def status_for(slugs: DataFrame, day_stats: DataFrame, as_of: dt.date, options: ReportOptions) -> DataFrame:
    """Activity status of every slug from per-day (rows, low rows, total) statistics."""
    start, end = options.window(as_of)
    n_days = options.lookback_days + 1
    in_window = day_stats.where(
        F.col("url_id").isNotNull() & (F.col("sales_date") >= F.lit(start)) & (F.col("sales_date") <= F.lit(end))
    )
    per_slug = in_window.groupBy("url_id").agg(
        F.sum("n").alias("rows"), F.sum("low").alias("low"), F.sum("t").alias("t"), F.count(F.lit(1)).alias("days")
    )
    zero_low = 1 if 0 <= options.low_sales_max else 0
    joined = slugs.join(per_slug, "url_id", "left")
    days_with_rows = F.coalesce(F.col("days"), F.lit(0))
    low_days = F.coalesce(F.col("low"), F.lit(0)) + (F.lit(n_days) - days_with_rows) * F.lit(zero_low)
    entries = F.coalesce(F.col("rows"), F.lit(0)) + (F.lit(n_days) - days_with_rows)
    return joined.select(
        "url_id",
        low_days.cast("bigint").alias("low_days"),
        round_half_even(F.coalesce(F.col("t"), F.lit(0)) / entries).alias("avg_trx"),
        F.when(low_days >= options.inactive_min_low_days, "Non active").otherwise("Active").alias("status"),
    )
