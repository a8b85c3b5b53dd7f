"""How stores start to trade after their first payment, and where their trade falls for good.

All results come from store-day totals, so outlets, restatements and copies are
folded before any window; a store's window holds at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.operators.payments import first_payments
from cohortlens.operators.recap import store_day_totals
from cohortlens.session import dealt_by


def time_to_first_sale(payments: DataFrame, channels: DataFrame, current_paid: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per channel group and day since the first payment, the share of stores still waiting for a sale (Kaplan-Meier).

    Stores that first paid from ``first`` to ``last`` are watched from that day
    until they trade or ``last`` comes.  Those still waiting then count as long
    as they were watched and never as started.
    """
    watched = first_payments(payments).where(F.col("paid_date").between(F.lit(first), F.lit(last)))
    trading = store_day_totals(current_paid).where((F.col("paid_trx") > 0) & F.col("sales_date").between(F.lit(first), F.lit(last)))
    since = (watched["store_id"] == trading["store_id"]) & (trading["sales_date"] >= watched["paid_date"])
    outcome = (
        watched.join(trading, since, "left")
        .groupBy(watched["store_id"], "paid_date", "channel_code")
        .agg(F.min("sales_date").alias("start"))
        .join(channels.select("channel_code", "channel_group"), "channel_code", "left")
    )
    ended = outcome.groupBy("channel_group", F.datediff(F.coalesce("start", F.lit(last)), "paid_date").alias("day")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("start").alias("started")
    )
    # From here on there is one row per group and day at most.
    by_day = Window.partitionBy("channel_group").orderBy("day")
    spans = ended.select("channel_group", "ended", "started", F.col("day").alias("on"), F.coalesce(F.lag("day").over(by_day) + 1, F.lit(0)).alias("from"))
    filled = spans.withColumn("day", F.explode(F.sequence("from", "on"))).select("channel_group", "day", *(F.when(F.col("day") == F.col("on"), F.col(c)).otherwise(0).alias(c) for c in ("ended", "started")))
    at_risk = F.sum("ended").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shares = filled.withColumn("at_risk", at_risk).withColumn("stay", 1 - F.col("started") / F.col("at_risk"))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return shares.select("channel_group", "day", "at_risk", "started", F.product("stay").over(so_far).alias("waiting_share"))


def lasting_trade_drops(current_paid: DataFrame, first: dt.date, last: dt.date, min_days: int = 14) -> DataFrame:
    """Stores whose daily transactions fell to at most half, by more than their usual spread, and the day it happened.

    A store's days from its first sale to ``last`` are split in two where the
    squared distances to the two means are least; equal splits go to the
    earliest day.  With sums s and t over m and n days, that is where
    (s n - t m)² / (m n) is greatest.  Its whole part and its remainder are
    compared, so rounding never decides.
    """
    totals = dealt_by(store_day_totals(current_paid.where(F.col("sales_date").between(F.lit(first), F.lit(last)))), "store_id")
    store, by_day = Window.partitionBy("store_id"), Window.partitionBy("store_id").orderBy("sales_date")
    series = (
        totals.withColumn("begin", F.min(F.when(F.col("paid_trx") > 0, F.col("sales_date"))).over(store))
        .where(F.col("sales_date") >= F.col("begin"))
        .select(
            "store_id", "begin",
            F.sum("paid_trx").over(by_day).alias("before"),
            F.sum("paid_trx").over(store).alias("total"),
            F.sum(F.col("paid_trx").cast("double") * F.col("paid_trx")).over(store).alias("squares"),
            F.date_add("sales_date", 1).alias("from"),
            F.coalesce(F.lead("sales_date").over(by_day), F.lit(last)).alias("to"),
        )
        .where(F.col("from") <= F.col("to"))
    )
    # Days without rows are possible splits, too: the sums before them are those of the last day with rows.
    splits = (
        series.withColumn("drop_day", F.explode(F.sequence("from", "to")))
        .withColumns({"m": F.datediff("drop_day", "begin"), "n": F.datediff(F.lit(last), "drop_day") + 1, "after": F.col("total") - F.col("before")})
        .where((F.col("m") >= min_days) & (F.col("n") >= min_days))
        .withColumn("gap", (F.col("before") * F.col("n") - F.col("after") * F.col("m")).cast("decimal(19,0)"))
    )
    whole = F.expr("(gap * gap) div (m * n)")
    rest = F.expr("cast((gap * gap) % (m * n) as double) / (m * n)")
    best = splits.groupBy("store_id").agg(
        F.max(F.struct(whole.alias("whole"), rest.alias("rest"), (-F.unix_date("drop_day")).alias("earlier"), "drop_day", "m", "n", "before", "after", "squares")).alias("b")
    ).select("store_id", "b.*")
    days = F.col("m") + F.col("n")
    least = F.col("squares") - F.pow(F.col("before") + F.col("after"), F.lit(2)) / days - (F.col("whole") + F.col("rest")) / days
    found = best.select(
        "store_id", "drop_day", (F.col("before") / F.col("m")).alias("mean_before"), (F.col("after") / F.col("n")).alias("mean_after"),
        F.sqrt(F.greatest(least, F.lit(0.0)) / days).alias("spread"),
        (2 * F.col("after") * F.col("m") <= F.col("before") * F.col("n")).alias("halved"),
    )
    dropped = F.col("halved") & (F.col("mean_before") > 0) & (F.col("mean_before") - F.col("mean_after") >= F.col("spread"))
    return found.where(dropped).select("store_id", "drop_day", "mean_before", "mean_after")
