"""The merchant master table: one wide row per store with its listing, subscription and trading history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.payments import deduplicated, plan_months
from cohortlens.operators.recap import store_day_totals
from cohortlens.operators.roster import ROSTER_COLUMNS
from cohortlens.operators.subscriptions import of_known_stores


def listings(roster: DataFrame) -> DataFrame:
    """Per store: roster rows, exact copies counted once, and the latest load period."""
    rows = roster.where(F.col("store_id").isNotNull()).select(*ROSTER_COLUMNS).distinct()
    return rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("listings"), F.max("period").alias("last_period"))


def subscription_history(payments: DataFrame, channels: DataFrame) -> DataFrame:
    """Per store: invoices, revenue, first payment with its channel group, and the end of the latest invoice's coverage."""
    months = plan_months()
    per_store = of_known_stores(deduplicated(payments)).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").alias("revenue"),
        F.min(F.struct("paid_date", "invoice_id", "channel_code")).alias("first"),
        F.max(F.when(months.isNotNull(), F.struct("paid_date", "invoice_id", months.alias("months")))).alias("latest"),
    )
    groups = channels.select("channel_code", "channel_group")
    return per_store.withColumn("channel_code", F.col("first.channel_code")).join(groups, "channel_code", "left").select(
        "store_id", "invoices", "revenue",
        F.col("first.paid_date").alias("first_paid_date"),
        "channel_group",
        F.add_months("latest.paid_date", F.col("latest.months")).alias("coverage_end"),
    )


def trading_history(current_paid: DataFrame) -> DataFrame:
    """Per store: days with paid transactions, the first and last of them, and all paid transactions."""
    traded = F.when(F.col("paid_trx") > 0, F.col("sales_date"))
    return store_day_totals(current_paid).groupBy("store_id").agg(
        F.count(traded).alias("trading_days"),
        F.min(traded).alias("first_trade"),
        F.max(traded).alias("last_trade"),
        F.sum("paid_trx").alias("paid_trx"),
    )


def merchant_master(stores: DataFrame, roster: DataFrame, payments: DataFrame, channels: DataFrame, current_paid: DataFrame) -> DataFrame:
    """One row per store of the directory; counts and sums are 0 and other columns NULL where a store has no history.

    Each source is reduced to one row per store first.  All of them are then
    partitioned by store, so the joins move no rows again.
    """
    wide = stores.select(F.col("id").alias("store_id"), "url_id", "store_name", "is_test")
    for history in (listings(roster), subscription_history(payments, channels), trading_history(current_paid)):
        wide = wide.join(history, "store_id", "left")
    return wide.fillna(0, ["listings", "invoices", "revenue", "trading_days", "paid_trx"])
