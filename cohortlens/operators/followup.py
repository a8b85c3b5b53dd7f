"""Whom the onboarding team has to see to: stores to call, and merchants missing from its sheet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohort import inactive_followup
from cohortlens.operators.payments import expiring_subscriptions, new_merchants, plan_months
from cohortlens.operators.recap import store_day_totals
from cohortlens.operators.roster import ROSTER_COLUMNS, drop_blank_rows
from cohortlens.operators.subscriptions import trading_days

#: Reasons for a call, in the order in which the list shows them.
REASONS = ["not_listed", "not_started", "inactive", "expiring", "unbilled"]


def stores_to_call(
    payments: DataFrame, roster: DataFrame, current_paid: DataFrame, stores: DataFrame, summary: DataFrame, as_of: dt.date, days: int = 7
) -> DataFrame:
    """One row per store that needs a call on ``as_of``, with its slug and all reasons; test stores are left out.

    ``summary`` is the merchant summary of that day.  A reason is found by one
    join for all stores, and the reasons of a store are combined as flags.
    """
    since, until = F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of)
    new = new_merchants(payments, as_of).select("store_id", "paid_date")
    trading = store_day_totals(current_paid).where((F.col("paid_trx") > 0) & (F.col("sales_date") <= until))
    started = (new["store_id"] == trading["store_id"]) & (trading["sales_date"] >= new["paid_date"])
    found = {
        "not_listed": new.join(roster.select("store_id"), "store_id", "left_anti"),
        "not_started": new.where(F.col("paid_date") <= since).join(trading, started, "left_anti"),
        "inactive": inactive_followup(summary).select(F.explode("store_ids").alias("store_id")),
        "expiring": expiring_subscriptions(payments, as_of),
        "unbilled": trading_days(current_paid, payments).where(F.col("lapsed") & F.col("day").between(since, until)),
    }
    calls = None
    for reason in REASONS:
        flagged = found[reason].select("store_id", *(F.lit(reason == r).alias(r) for r in REASONS))
        calls = flagged if calls is None else calls.unionByName(flagged)
    known = stores.select(F.col("id").alias("store_id"), "url_id", "is_test")
    return (
        calls.groupBy("store_id").agg(*(F.bool_or(r).alias(r) for r in REASONS))
        .join(known, "store_id", "left")
        .where(~F.coalesce("is_test", F.lit(False)))
        .select("store_id", "url_id", F.array_compact(F.array(*(F.when(F.col(r), F.lit(r)) for r in REASONS))).alias("reasons"))
    )


def missing_sheet_rows(roster: DataFrame, payments: DataFrame, stores: DataFrame, end_date: dt.date, months: int = 3) -> DataFrame:
    """A full sheet row for each newly paying merchant whose store and invoice the sheet doesn't have.

    What people fill in (note, activation, products, onboarding) stays NULL.
    """
    listed = drop_blank_rows(roster)
    new = (
        new_merchants(payments, end_date, months)
        .join(listed.select("store_id"), "store_id", "left_anti")
        .join(listed.select("invoice_no"), "invoice_no", "left_anti")
        .join(stores.select(F.col("id").alias("store_id"), "url_id"), "store_id", "left")
    )
    filled = {
        "data_channel": F.col("channel_code"),
        "expire_date": F.date_format(F.add_months("paid_date", plan_months()), "dd/MM/yyyy"),
    } | {name: F.lit(None) for name in ("note", "activated_date", "product_count", "onboard_date")}
    return new.select(*(filled.get(name, F.col(name)).cast(roster.schema[name].dataType).alias(name) for name in ROSTER_COLUMNS))
