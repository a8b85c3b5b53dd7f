"""Subscription payments: deduplication, acquisitions, renewals and revenue.

A store's first payment is its acquisition; later invoices are renewals.  The
payments feed re-syncs rows, so an invoice can appear several times as exact
copies; every metric works on one row per invoice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_label, parse_day_first
from cohortlens.functions.numeric import round_half_even

PAYMENT_COLUMNS = [
    "invoice_id",
    "invoice_no",
    "store_id",
    "billing_no",
    "plan_code",
    "amount",
    "paid_date",
    "paid_at",
    "channel_code",
]


def deduplicated(payments: DataFrame) -> DataFrame:
    """One row per invoice: rows that share an invoice id are exact copies, which collapse in every task first."""
    return payments.select(*PAYMENT_COLUMNS).distinct()


def first_payments(payments: DataFrame) -> DataFrame:
    """Each store's first payment: earliest paid_date, ties to the smallest invoice id.

    Rows without a store or a date are ignored.  The earliest row is a
    ``min(struct)`` aggregate per store, combined map-side.
    """
    rows = payments.where(F.col("store_id").isNotNull() & F.col("paid_date").isNotNull())
    first = F.min(
        F.struct("paid_date", "invoice_id", "invoice_no", "billing_no", "plan_code", "channel_code", "amount")
    ).alias("f")
    return rows.groupBy("store_id").agg(first).select(
        "store_id",
        "f.invoice_id",
        "f.invoice_no",
        "f.billing_no",
        "f.plan_code",
        "f.channel_code",
        "f.amount",
        "f.paid_date",
    )


def new_merchants(payments: DataFrame, end_date: dt.date, months: int = 3) -> DataFrame:
    """Stores whose first-ever payment falls in the ``months`` months up to ``end_date``.

    The window starts on the same day of month ``months`` earlier (clamped
    to the month's end) and both ends are inclusive.  Defining acquisition as
    the first payment is an assumption of this extract.
    """
    start = F.add_months(F.lit(end_date), -months)
    return (
        first_payments(payments)
        .where((F.col("paid_date") >= start) & (F.col("paid_date") <= F.lit(end_date)))
        .select(
            F.lit(end_date.strftime("%Y-%m")).alias("period"),
            "store_id",
            "invoice_id",
            "invoice_no",
            "billing_no",
            "plan_code",
            "channel_code",
            "paid_date",
            month_label("paid_date").alias("payment_date"),
        )
    )


def acquisitions_monthly(payments: DataFrame) -> DataFrame:
    """Newly paying stores per month of first payment and acquisition channel."""
    return (
        first_payments(payments)
        .groupBy(month_label("paid_date").alias("month"), "channel_code")
        .agg(F.count(F.lit(1)).alias("new_stores"))
    )


def plan_mix(payments: DataFrame) -> DataFrame:
    """Newly acquired stores per month of first payment and starting plan."""
    return (
        first_payments(payments)
        .groupBy(month_label("paid_date").alias("month"), "plan_code")
        .agg(F.count(F.lit(1)).alias("stores"))
    )


def renewal_rate(payments: DataFrame) -> DataFrame:
    """Per acquisition month: stores acquired, those that paid again, and the share.

    The first payment and the number of dated invoices of each store come
    from one aggregate per store.
    """
    rows = deduplicated(payments).where(F.col("store_id").isNotNull() & F.col("paid_date").isNotNull())
    per_store = rows.groupBy("store_id").agg(
        F.min(F.struct("paid_date", "invoice_id")).alias("f"),
        F.count(F.lit(1)).alias("invoices"),
    )
    return (
        per_store.groupBy(month_label("f.paid_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("stores"), F.count_if(F.col("invoices") > 1).alias("renewed"))
        .withColumn("renewal_pct", round_half_even(F.col("renewed") / F.col("stores") * F.lit(100.0)))
    )


def revenue_by_plan(payments: DataFrame) -> DataFrame:
    """Invoices, invoiced amount and paying stores per month and plan."""
    return (
        deduplicated(payments)
        .where(F.col("paid_date").isNotNull())
        .groupBy(month_label("paid_date").alias("month"), "plan_code")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("amount").alias("amount"),
            F.count_distinct("store_id").alias("paying_stores"),
        )
    )


def plan_months(plan_code: str = "plan_code") -> Column:
    """Months a plan covers: 1 for monthly ('-M') and 12 for yearly ('-Y') codes, else NULL."""
    c = F.col(plan_code)
    return F.when(c.endswith("-M"), F.lit(1)).when(c.endswith("-Y"), F.lit(12))


def mrr_by_month(payments: DataFrame) -> DataFrame:
    """Monthly recurring revenue: each invoice spread evenly over the months it covers.

    Each invoice expands to at most 12 rows (one per covered month), a
    bounded narrow explode before the monthly aggregate.  Amounts are summed
    exactly per plan length and divided once, so the result does not depend
    on the order in which partial sums are combined.
    """
    rows = deduplicated(payments).where(F.col("paid_date").isNotNull()).withColumn("len", plan_months())
    covered = rows.where(F.col("len").isNotNull()).select(
        "store_id",
        "amount",
        "len",
        F.explode(F.sequence(F.lit(0), F.col("len") - 1)).alias("k"),
        F.trunc("paid_date", "month").alias("m0"),
    )
    monthly_amount = F.coalesce(F.sum(F.when(F.col("len") == 1, F.col("amount"))), F.lit(0))
    yearly_amount = F.coalesce(F.sum(F.when(F.col("len") == 12, F.col("amount"))), F.lit(0))
    return covered.groupBy(month_label(F.add_months("m0", F.col("k"))).alias("month")).agg(
        (monthly_amount.cast("double") + yearly_amount.cast("double") / F.lit(12.0)).alias("mrr"),
        F.count_distinct("store_id").alias("subscribers"),
    )


def expiring_subscriptions(payments: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    """Stores whose latest paid subscription ends within ``horizon_days`` after ``as_of``.

    The latest invoice is the greatest by (paid_date, invoice_id), payments
    dated after ``as_of`` included; coverage ends the plan length in calendar
    months after paid_date, clamped to the month's end.
    """
    rows = (
        deduplicated(payments)
        .where(F.col("store_id").isNotNull() & F.col("paid_date").isNotNull())
        .withColumn("len", plan_months())
        .where(F.col("len").isNotNull())
    )
    latest = rows.groupBy("store_id").agg(F.max(F.struct("paid_date", "invoice_id", "plan_code", "len")).alias("l"))
    end = F.add_months(F.col("l.paid_date"), F.col("l.len"))
    return latest.select(
        "store_id", F.col("l.invoice_id").alias("invoice_id"), F.col("l.plan_code").alias("plan_code"), end.alias("coverage_end")
    ).where((F.col("coverage_end") > F.lit(as_of)) & (F.col("coverage_end") <= F.lit(as_of + dt.timedelta(days=horizon_days))))


def billing_accounts(payments: DataFrame) -> DataFrame:
    """Billing accounts paying for more than one store, with their stores and total.

    The amount includes the account's invoices without a store id.
    """
    rows = deduplicated(payments).where(F.col("billing_no").isNotNull())
    per_account = rows.groupBy("billing_no").agg(
        F.count_distinct("store_id").alias("stores"),
        F.array_sort(F.collect_set("store_id")).alias("store_ids"),
        F.sum("amount").alias("amount"),
    )
    return per_account.where(F.col("stores") > 1)


def coverage_gaps(payments: DataFrame, prepared: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Stores first paying in [first_month, last_month] that the roster does not list by id."""
    listed = prepared.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    month = month_label("paid_date")
    return (
        first_payments(payments)
        .where((month >= F.lit(first_month)) & (month <= F.lit(last_month)))
        .join(listed, "store_id", "left_anti")
        .select("store_id", "paid_date", "invoice_no", "channel_code")
    )


def invoice_lookup(payments: DataFrame) -> DataFrame:
    """One row per (invoice_no, invoice_id) of the deduplicated payments."""
    return deduplicated(payments).where(F.col("invoice_no").isNotNull()).select(
        "invoice_no", F.col("store_id").alias("paid_store_id"), "paid_date"
    )


def roster_payment_mismatch(prepared: DataFrame, payments: DataFrame) -> DataFrame:
    """Roster rows whose invoice is unknown or disagrees with the payment on store or month.

    Each roster row gives one row per issue: 'invoice_missing',
    'store_differs' (some matching payment has a store id, the row has one,
    and they differ) or 'month_differs' (the cohort label differs from the
    month of some matching payment, NULLs included).  Payments are first
    summarised per invoice number (store and month ranges, missing dates),
    so each roster row joins at most one summary row.
    """
    per_invoice = (
        invoice_lookup(payments)
        .withColumn("paid_month", month_label("paid_date"))
        .groupBy("invoice_no")
        .agg(
            F.min("paid_store_id").alias("min_store"),
            F.max("paid_store_id").alias("max_store"),
            F.min("paid_month").alias("min_month"),
            F.max("paid_month").alias("max_month"),
            F.max(F.col("paid_month").isNull().cast("int")).alias("month_missing"),
        )
        .withColumn("matched", F.lit(True))
    )
    rows = prepared.where(F.col("invoice_no").isNotNull()).select("invoice_no", "url_id", "store_id", "payment_date")
    joined = rows.join(per_invoice, "invoice_no", "left")
    matched = F.col("matched").isNotNull()
    store_differs = F.col("store_id").isNotNull() & (
        (F.col("min_store") != F.col("store_id")) | (F.col("max_store") != F.col("store_id"))
    )
    month_differs = (
        F.col("payment_date").isNull()
        | (F.col("month_missing") == 1)
        | (F.col("min_month") != F.col("payment_date"))
        | (F.col("max_month") != F.col("payment_date"))
    )
    issues = F.array(
        F.when(~matched, F.lit("invoice_missing")),
        F.when(matched & F.coalesce(store_differs, F.lit(False)), F.lit("store_differs")),
        F.when(matched & F.coalesce(month_differs, F.lit(False)), F.lit("month_differs")),
    )
    return joined.select(
        "invoice_no", "url_id", "store_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")
    )


def payment_to_onboard_days(roster: DataFrame, payments: DataFrame) -> DataFrame:
    """Per cohort label: days from the invoice payment to assisted onboarding.

    Uses roster rows with a cohort label and a valid onboarding date, matched
    by invoice number to dated payments; unmatched rows are left out.
    """
    from cohortlens.operators.roster import drop_blank_rows

    rows = (
        drop_blank_rows(roster)
        .where(F.col("payment_date").isNotNull())
        .select("invoice_no", F.col("payment_date").alias("cohort"), parse_day_first("onboard_date").alias("onboarded"))
        .where(F.col("onboarded").isNotNull())
    )
    paid = invoice_lookup(payments).where(F.col("paid_date").isNotNull())
    days = rows.join(paid, "invoice_no").select("cohort", F.datediff("onboarded", "paid_date").alias("days"))
    return days.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("days").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )
