"""Subscriptions over time: what they cover, how recurring revenue moves, what a store brings in.

An invoice covers its store for the length of its plan.  All results come from
per-store aggregates and windows that hold at most one row per day or month of
a store, however many invoices, outlets or copies it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.dates import month_label
from cohortlens.operators.payments import deduplicated, first_payments, plan_months
from cohortlens.operators.recap import store_day_totals

#: Invoiced amounts are added up in parts of this many per month, so that yearly plans divide without rounding.
MONTHS_A_YEAR = 12


def of_known_stores(payments: DataFrame) -> DataFrame:
    """Payment rows with a store and a payment day."""
    return payments.where(F.col("store_id").isNotNull() & F.col("paid_date").isNotNull())


def month_number(day: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by 1."""
    return F.year(day) * MONTHS_A_YEAR + F.month(day) - 1


def month_of(number: Column) -> Column:
    """The ``yyyy-MM`` label of a ``month_number``."""
    return month_label(F.make_date(F.floor(number / MONTHS_A_YEAR).cast("int"), (number % MONTHS_A_YEAR + 1).cast("int"), F.lit(1)))


def trading_days(current_paid: DataFrame, payments: DataFrame) -> DataFrame:
    """Each store's days with paid sales (store_id, day, trx): whether ``covered`` by a subscription, or ``lapsed`` after one.

    An invoice covers its payment day and those after it for the calendar months
    of its plan.  Invoices and trading days of a store are put in one order by
    date; a day is covered if the latest end of all invoices up to it lies
    beyond it.  So no day is paired with invoices, and overlaps don't matter.
    Copies of an invoice change nothing.
    """
    trading = store_day_totals(current_paid).where(F.col("paid_trx") > 0)
    invoices = (
        of_known_stores(payments)
        .groupBy("store_id", F.col("paid_date").alias("day"))
        .agg(F.max(F.add_months("paid_date", plan_months())).alias("covered_until"))
    )
    marks = invoices.select("store_id", "day", "covered_until", F.lit(None).cast("bigint").alias("trx")).unionByName(
        trading.select("store_id", F.col("sales_date").alias("day"), F.lit(None).cast("date").alias("covered_until"), F.col("paid_trx").alias("trx"))
    )
    so_far = Window.partitionBy("store_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = marks.select(
        "store_id", "day", "trx",
        F.max("covered_until").over(so_far).alias("until"),
        F.count_if(F.col("trx").isNull()).over(so_far).alias("payments"),
    ).where(F.col("trx").isNotNull())
    covered = F.coalesce(F.col("until") > F.col("day"), F.lit(False))
    return days.select("store_id", "day", "trx", covered.alias("covered"), (~covered & (F.col("payments") > 0)).alias("lapsed"))


def unbilled_trading(current_paid: DataFrame, payments: DataFrame) -> DataFrame:
    """Per trading store: days under a subscription, days after it lapsed, and days before any payment."""
    covered, lapsed = F.col("covered"), F.col("lapsed")
    return trading_days(current_paid, payments).groupBy("store_id").agg(
        F.count_if(covered).alias("covered_days"),
        F.count_if(lapsed).alias("lapsed_days"),
        F.count_if(~covered & ~lapsed).alias("unpaid_days"),
        F.min(F.when(lapsed, F.col("day"))).alias("first_lapsed_day"),
        F.coalesce(F.sum(F.when(lapsed, F.col("trx"))), F.lit(0)).alias("lapsed_trx"),
    )


def mrr_movements(payments: DataFrame) -> DataFrame:
    """Per month: recurring revenue of new, returning, growing, shrinking and lost stores, and the total.

    An invoice is spread evenly over the calendar months that its plan covers.
    Amounts are compared and added as whole twelfths, so rounding never counts as
    a movement.  A store's month is compared with its previous and next covered
    month, which tells new, returning and lost stores apart without a grid.
    """
    length = plan_months()
    invoices = of_known_stores(deduplicated(payments)).where(length.isNotNull()).select(
        "store_id", month_number("paid_date").alias("paid"), length.alias("length"), "amount"
    )
    span = invoices.agg(F.min("paid").alias("first"), F.max("paid").alias("last"))
    months = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("month"))
    monthly = (
        invoices.withColumn("month", F.explode(F.sequence("paid", F.col("paid") + F.col("length") - 1)))
        .groupBy("store_id", "month")
        .agg(F.sum(F.col("amount") * (F.lit(MONTHS_A_YEAR) / F.col("length")).cast("bigint")).alias("now"))
    )
    by_month = Window.partitionBy("store_id").orderBy("month")
    steps = monthly.select(
        "month", "now",
        F.lag("month").over(by_month).alias("month_before"),
        F.lag("now").over(by_month).alias("before"),
        F.lead("month").over(by_month).alias("month_after"),
    )
    went_on = F.col("month_before") == F.col("month") - 1
    change = F.col("now") - F.col("before")
    nothing = F.lit(0).cast("bigint")
    kinds = {
        "new_mrr": F.when(F.col("month_before").isNull(), F.col("now")),
        "returned_mrr": F.when(~went_on, F.col("now")),
        "expansion_mrr": F.when(went_on & (change > 0), change),
        "contraction_mrr": F.when(went_on & (change < 0), -change),
    }
    covered = F.struct(F.col("month"), *(F.coalesce(value, nothing).alias(name) for name, value in kinds.items()), nothing.alias("churned_mrr"), F.col("now").alias("closing_mrr"))
    lost = F.struct((F.col("month") + 1).alias("month"), *(nothing.alias(name) for name in kinds), F.col("now").alias("churned_mrr"), nothing.alias("closing_mrr"))
    stays = F.coalesce(F.col("month_after") == F.col("month") + 1, F.lit(False))
    names = [*kinds, "churned_mrr", "closing_mrr"]
    moves = steps.select(F.explode(F.when(stays, F.array(covered)).otherwise(F.array(covered, lost))).alias("m")).select("m.*")
    totals = moves.groupBy("month").agg(*(F.sum(name).alias(name) for name in names))
    return months.join(totals, "month", "left").select(
        month_of(F.col("month")).alias("month"),
        *((F.coalesce(name, nothing) / F.lit(float(MONTHS_A_YEAR))).alias(name) for name in names),
    )


def cohort_lifetime_revenue(payments: DataFrame, channels: DataFrame) -> DataFrame:
    """Revenue that the stores acquired in a month through a channel group have brought in after each month.

    One row per group and month since acquisition, up to the month of the latest
    payment, also where nothing was paid.  Invoices are summed per month first;
    each sum then holds until the next month with a payment.
    """
    invoices = of_known_stores(deduplicated(payments))
    acquired = (
        first_payments(payments)
        .join(channels.select("channel_code", "channel_group"), "channel_code", "left")
        .select("store_id", F.col("invoice_id").alias("first_invoice"), month_number("paid_date").alias("acquired"), "channel_group")
    )
    group = ["acquired", "channel_group"]
    index = month_number("paid_date") - F.col("acquired")
    paid = (
        invoices.join(acquired, "store_id")
        .groupBy(*group, index.alias("month_index"))
        .agg(F.sum("amount").alias("paid"), F.count_if(F.col("invoice_id") == F.col("first_invoice")).alias("new"))
    )
    in_order = Window.partitionBy(*group).orderBy("month_index")
    last = payments.agg(F.max(month_number("paid_date"))).scalar()
    following = F.coalesce(F.lead("month_index").over(in_order), last - F.col("acquired") + 1)
    held = paid.select(
        *group, "month_index", following.alias("next"), F.sum("paid").over(in_order).alias("revenue"), F.sum("new").over(in_order).alias("stores")
    )
    return held.select(
        month_of(F.col("acquired")).alias("month"),
        "channel_group",
        F.explode(F.sequence(F.col("month_index"), F.col("next") - 1)).alias("month_index"),
        "stores",
        "revenue",
        (F.col("revenue") / F.col("stores")).alias("revenue_per_store"),
    )


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value`` (a double, not null) per ``keys`` (not null), without gathering a group in one task.

    Approximate quantiles on both sides enclose the median.  Only the different
    values between them are put in order; those below are counted.
    """
    around = F.percentile_approx(value, F.array(F.lit(0.499), F.lit(0.501)), F.lit(10_000))
    bounds = rows.groupBy(*keys).agg(around.alias("around"), F.count(F.lit(1)).alias("n"))
    near = rows.join(bounds, keys).where(F.col(value) <= F.col("around")[1])
    counted = near.groupBy(*keys, "n", F.when(F.col(value) >= F.col("around")[0], F.col(value)).alias("at")).agg(F.count(F.lit(1)).alias("rows"))
    up_to = F.sum("rows").over(Window.partitionBy(*keys).orderBy(F.col("at").asc_nulls_first()))
    middle = (F.min(F.when(F.col("up_to") >= F.floor((F.col("n") + k) / 2), F.col("at"))) for k in (1, 2))
    return counted.withColumn("up_to", up_to).groupBy(*keys).agg((sum(middle) / 2).alias("median"))


def subscription_cost_share(payments: DataFrame, current_paid: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Per month and plan: subscribers, those without turnover, and the median share of turnover that the plan costs the others.

    An invoice is spread evenly over the months its plan covers, in whole
    twelfths; turnover is the month's paid sales over all outlets.
    """
    length, in_range = plan_months(), F.col("month").between(first_month, last_month)
    costs = (
        of_known_stores(deduplicated(payments)).where(length.isNotNull())
        .select("store_id", "plan_code", "amount", length.alias("length"), month_number("paid_date").alias("paid"))
        .withColumn("covered", F.explode(F.sequence("paid", F.col("paid") + F.col("length") - 1)))
        .withColumn("month", month_of(F.col("covered")))
        .where(in_range)
        .groupBy("store_id", "month", "plan_code")
        .agg(F.sum(F.col("amount") * (F.lit(MONTHS_A_YEAR) / F.col("length")).cast("bigint")).alias("twelfths"))
    )
    turnover = (
        current_paid.select("store_id", month_label("sales_date").alias("month"), "sales_amount").where(in_range)
        .groupBy("store_id", "month").agg(F.sum("sales_amount").alias("turnover"))
    )
    share = F.col("twelfths") / F.lit(float(MONTHS_A_YEAR)) / F.col("turnover") * 100
    shares = costs.join(turnover, ["store_id", "month"], "left").select("month", "plan_code", F.when(F.col("turnover") > 0, share).alias("share"))
    counts = shares.groupBy("month", "plan_code").agg(F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("share").isNull()).alias("idle"))
    medians = exact_medians(shares.where(F.col("share").isNotNull()), ["month", "plan_code"], "share")
    return counts.join(medians, ["month", "plan_code"], "left").withColumnRenamed("median", "median_share")


def unstarted_payers(first: DataFrame, day_totals: DataFrame, since: dt.date, until: dt.date, days: int = 7) -> DataFrame:
    """Stores that first paid from ``since`` on and had no paid sale by their deadline, which is ``until`` at the latest.

    ``first`` holds each store's first payment, ``day_totals`` its paid
    transactions per day.  The deadline is ``days`` days after the payment.
    """
    watched = first.withColumn("deadline", F.date_add("paid_date", days)).where(
        (F.col("paid_date") >= F.lit(since)) & (F.col("deadline") <= F.lit(until))
    )
    trading = day_totals.where((F.col("paid_trx") > 0) & (F.col("sales_date") >= F.lit(since)) & (F.col("sales_date") <= F.lit(until)))
    started = (watched["store_id"] == trading["store_id"]) & trading["sales_date"].between(watched["paid_date"], watched["deadline"])
    return watched.join(trading, started, "left_anti").select("store_id", "paid_date", "deadline", "invoice_no", "channel_code")
