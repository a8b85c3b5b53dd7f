"""How much assisted onboarding raises the share of active merchants, like compared with like."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merchants_to_compare(prepared: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per roster slug: first monthly cohort, whether it was onboarded with help by ``as_of``, channel and plan.

    ``prepared`` holds monthly cohorts.  Of several channels or plans the
    smallest counts.  Slugs without a cohort up to ``as_of``'s month are left out.
    """
    month = F.lit(as_of.strftime("%Y-%m"))
    plans = payments.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(F.min("plan_code").alias("plan"))
    return (
        prepared.where(F.col("url_id").isNotNull())
        .join(plans, "invoice_no", "left")
        .groupBy("url_id")
        .agg(
            F.min("cohort").alias("cohort"),
            F.coalesce(F.bool_or(F.col("onboard_month") <= month), F.lit(False)).alias("assisted"),
            F.min(F.upper(F.trim("data_channel"))).alias("channel"),
            F.min("plan").alias("plan"),
        )
        .where(F.col("cohort") <= month)
    )


def onboarding_effect(merchants: DataFrame, status: DataFrame) -> DataFrame:
    """Per cohort: merchants, how many were assisted, and by how many points more of them are active.

    ``raw_gap`` compares all assisted merchants with all others.  ``effect``
    compares them within groups of the same channel and plan, and weights each
    group's gap by its assisted merchants; ``compared`` of them have others in
    their group.  A missing channel or plan is a value of its own.  Both are NULL
    where a side is empty.
    """
    active = F.col("status") == "Active"
    groups = (
        merchants.join(status.select("url_id", "status"), "url_id")
        .groupBy("cohort", "channel", "plan")
        .agg(
            F.count_if("assisted").alias("assisted"),
            F.count_if(~F.col("assisted")).alias("others"),
            F.count_if(F.col("assisted") & active).alias("active_assisted"),
            F.count_if(~F.col("assisted") & active).alias("active_others"),
        )
    )
    none = F.lit(0)
    comparable = (F.col("assisted") > 0) & (F.col("others") > 0)
    # The gap times the assisted merchants, as a decimal: its sum doesn't depend on the order of groups.
    weighted = F.col("active_assisted") - F.col("assisted") * F.col("active_others") / F.nullif("others", none)
    totals = groups.groupBy("cohort").agg(
        *(F.sum(c).alias(c) for c in ("assisted", "others", "active_assisted", "active_others")),
        F.coalesce(F.sum(F.when(comparable, F.col("assisted"))), none).alias("compared"),
        F.sum(F.when(comparable, weighted.cast("decimal(38,15)"))).cast("double").alias("weighted"),
    )
    gap = F.col("active_assisted") / F.nullif("assisted", none) - F.col("active_others") / F.nullif("others", none)
    return totals.select(
        "cohort",
        (F.col("assisted") + F.col("others")).alias("merchants"),
        "assisted",
        "compared",
        (gap * 100).alias("raw_gap"),
        (F.col("weighted") / F.nullif("compared", none) * 100).alias("effect"),
    )
