"""Repairs of the onboarding sheet from payments, the store directory and the channel list.

Faults of typing hide merchants from the report: a missing store id, a slug that
the store no longer has, a channel in lower case, a full date as cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import cohort_month, month_label
from cohortlens.operators.roster import ROSTER_COLUMNS, drop_blank_rows

#: Columns that are repaired, in this order.
REPAIRED = ["store_id", "url_id", "data_channel", "payment_date"]


def _slug_key(slug: str) -> Column:
    return F.lower(F.trim(slug))


def _only(value: str) -> Column:
    """The group's value if all its non-null values are equal, else NULL."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def repaired_roster(roster: DataFrame, payments: DataFrame, stores: DataFrame, channels: DataFrame) -> DataFrame:
    """Every non-blank roster row with four columns repaired, and the names of those that changed in ``repairs``.

    * ``store_id``, if missing: the store that paid the row's invoice, else the
      one whose slug is the row's but for spaces and case.  Either counts only
      if there is exactly one.
    * ``url_id``: the current slug of that store.
    * ``data_channel``: trimmed and in upper case, if that is a known channel.
    * ``payment_date``: its calendar month, else that of the invoice's earliest payment.

    Where a repair finds nothing, the value stays as typed.  Each lookup has one
    row per key, so no join adds rows.
    """
    invoices = (
        payments.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(_only("store_id").alias("paid_store"), month_label(F.min("paid_date")).alias("paid_month"))
    )
    slugs = stores.where(F.col("url_id").isNotNull()).groupBy(_slug_key("url_id").alias("slug")).agg(_only("id").alias("slug_store"))
    current = stores.select(F.col("id").alias("found_store"), F.col("url_id").alias("current_slug"))
    known = channels.select(F.col("channel_code").alias("channel")).distinct()
    found = (
        drop_blank_rows(roster.select(*ROSTER_COLUMNS))
        .withColumns({"slug": _slug_key("url_id"), "typed_channel": F.upper(F.trim("data_channel"))})
        .join(invoices, "invoice_no", "left")
        .join(slugs, "slug", "left")
        .withColumn("found_store", F.coalesce("store_id", "paid_store", "slug_store"))
        .join(current, "found_store", "left")
        .join(known, F.col("typed_channel") == F.col("channel"), "left")
    )
    new = {
        "store_id": F.col("found_store"),
        "url_id": F.coalesce("current_slug", "url_id"),
        "data_channel": F.coalesce("channel", "data_channel"),
        "payment_date": F.coalesce(cohort_month("payment_date"), "paid_month", "payment_date"),
    }
    changed = F.array(*(F.when(~new[c].eqNullSafe(F.col(c)), F.lit(c)) for c in REPAIRED))
    return found.select(*(new[c].alias(c) if c in new else F.col(c) for c in ROSTER_COLUMNS), F.array_compact(changed).alias("repairs"))
