"""Onboarding roster: preparation, latest-period selection and data quality.

The roster is the onboarding team's sheet of newly acquired merchants.  It is
typed by hand, so rows may be blank, copied, or carry malformed dates; the
report keeps every non-blank row as it is and only derives new columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import (
    cohort_month,
    is_month_label,
    month_label,
    parse_day_first,
)
from cohortlens.sources.schemas import PREPARED_ROSTER_COLUMNS, ROSTER

ROSTER_COLUMNS = [f.name for f in ROSTER.fields]


def drop_blank_rows(roster: DataFrame) -> DataFrame:
    """Remove rows whose every column is NULL; all other rows stay, copies included."""
    return roster.na.drop(how="all")


def prepare_roster(roster: DataFrame, monthly_cohorts: bool = False) -> DataFrame:
    """Blank rows dropped, ``onboard_date`` turned into ``onboard_month``, ``cohort`` added.

    ``cohort`` is the payment date exactly as typed; with ``monthly_cohorts``
    it is the calendar month parsed from a ``yyyy-MM`` or ``yyyy-MM-dd``
    payment date instead (NULL if it is neither).  ``onboard_month`` is the
    ``yyyy-MM`` of a valid day-first onboarding date and NULL otherwise.
    Extra columns of the sheet pass through after the declared ones.
    """
    extra = [c for c in roster.columns if c not in ROSTER_COLUMNS]
    cohort = cohort_month("payment_date") if monthly_cohorts else F.col("payment_date")
    prepared = drop_blank_rows(roster).select(
        *[
            month_label(parse_day_first("onboard_date")).alias("onboard_month")
            if c == "onboard_date"
            else F.col(c)
            for c in ROSTER_COLUMNS
        ],
        cohort.alias("cohort"),
        *extra,
    )
    clashes = set(extra) & set(PREPARED_ROSTER_COLUMNS + ["status", "low_days", "avg_trx"])
    if clashes:
        raise ValueError(f"roster columns clash with derived columns: {sorted(clashes)}")
    return prepared


def latest_period(prepared: DataFrame) -> DataFrame:
    """Rows of the greatest non-NULL period, compared as text; repeats kept.

    The maximum is a one-row aggregate over the whole roster, semi-joined
    back on the period, so no rows pass through the driver; rows with a NULL
    period never qualify.
    """
    latest = prepared.agg(F.max("period").alias("latest_period"))
    return prepared.join(latest, F.col("period") == F.col("latest_period"), "left_semi")


# --- data quality ---------------------------------------------------------

VALIDATION_REASONS = [
    "no_slug",
    "no_store_id",
    "bad_payment_date",
    "bad_onboard_date",
    "bad_product_count",
]


def validation_reasons(roster: DataFrame) -> DataFrame:
    """Every non-blank roster row plus ``reasons``: the checks it fails, in order.

    * ``no_slug``: url_id NULL or empty after trimming spaces.
    * ``no_store_id``: store_id NULL.
    * ``bad_payment_date``: payment_date NULL or not exactly ``yyyy-MM``
      with a month from 01 to 12.
    * ``bad_onboard_date``: onboard_date present but not a valid day-first date.
    * ``bad_product_count``: product_count NULL or negative.
    """
    checks = [
        (F.col("url_id").isNull() | (F.trim("url_id") == ""), "no_slug"),
        (F.col("store_id").isNull(), "no_store_id"),
        (~is_month_label("payment_date"), "bad_payment_date"),
        (
            F.col("onboard_date").isNotNull() & parse_day_first("onboard_date").isNull(),
            "bad_onboard_date",
        ),
        (F.col("product_count").isNull() | (F.col("product_count") < 0), "bad_product_count"),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])
    return drop_blank_rows(roster).select(
        *ROSTER_COLUMNS, F.filter(flags, lambda x: x.isNotNull()).alias("reasons")
    )


def quality_summary(roster: DataFrame) -> DataFrame:
    """Per load period: rows missing ids, slugs or counts, bad dates and copies.

    A NULL period is its own group.  ``copied_rows`` is the group's rows minus
    its distinct rows over all twelve sheet columns.
    """
    rows = drop_blank_rows(roster)
    bad_onboard = F.col("onboard_date").isNotNull() & parse_day_first("onboard_date").isNull()
    counts = rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("store_id").isNull()).alias("missing_store_id"),
        F.count_if(F.col("url_id").isNull()).alias("missing_slug"),
        F.count_if(~is_month_label("payment_date")).alias("bad_payment_date"),
        F.count_if(bad_onboard).alias("bad_onboard_date"),
        F.count_if(F.col("product_count").isNull()).alias("missing_product_count"),
    )
    # Distinct rows per period: one pre-aggregated shuffle on all columns,
    # then a count per period (NULL-safe join on the period key).
    distinct_rows = (
        rows.select(*ROSTER_COLUMNS).distinct().groupBy("period").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return counts.join(distinct_rows, counts["period"].eqNullSafe(distinct_rows["period"])).select(
        counts["period"],
        "rows",
        "missing_store_id",
        "missing_slug",
        "bad_payment_date",
        "bad_onboard_date",
        "missing_product_count",
        (F.col("rows") - F.col("distinct_rows")).alias("copied_rows"),
    )


def repeated_slugs(prepared: DataFrame) -> DataFrame:
    """Slugs on more than one roster row, with their sorted periods and store ids."""
    return (
        prepared.where(F.col("url_id").isNotNull())
        .groupBy("url_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("period")).alias("periods"),
            F.array_sort(F.collect_set("store_id")).alias("store_ids"),
        )
        .where(F.col("rows") > 1)
    )


def slug_mismatch(prepared: DataFrame, stores: DataFrame) -> DataFrame:
    """Roster (store_id, slug) pairs whose slug differs from the directory's.

    ``issue`` is 'missing_store' (no directory row), 'store_slug_null',
    'case_or_space' (equal after trimming and lower-casing) or 'renamed'.
    These merchants get no sales in the report, because sales are labelled
    with the directory's slug.
    """
    pairs = (
        prepared.where(F.col("store_id").isNotNull() & F.col("url_id").isNotNull())
        .groupBy("store_id", F.col("url_id").alias("roster_url_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    directory = stores.select(
        F.col("id").alias("store_id"), F.col("url_id").alias("store_url_id"), F.lit(True).alias("known")
    )
    joined = pairs.join(directory, "store_id", "left")

    def norm(c: str):
        return F.lower(F.trim(F.col(c)))

    issue = (
        F.when(F.col("known").isNull(), "missing_store")
        .when(F.col("store_url_id").isNull(), "store_slug_null")
        .when(norm("roster_url_id") == norm("store_url_id"), "case_or_space")
        .otherwise("renamed")
    )
    return joined.where(
        F.col("known").isNull() | ~F.col("roster_url_id").eqNullSafe(F.col("store_url_id"))
    ).select("store_id", "roster_url_id", "store_url_id", issue.alias("issue"), "rows")


def onboarding_lag(prepared: DataFrame) -> DataFrame:
    """Months between cohort month and assisted onboarding, per cohort.

    Uses rows with a slug, an onboarding month and a cohort that is exactly
    ``yyyy-MM``.  Negative lags are early onboarding, 0 regular, positive late.
    """
    def month_index(c: str):
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    return (
        prepared.where(
            F.col("url_id").isNotNull() & F.col("onboard_month").isNotNull() & is_month_label("cohort")
        )
        .select(
            "cohort",
            (month_index("onboard_month") - month_index("cohort")).alias("lag_months"),
            "url_id",
        )
        .groupBy("cohort", "lag_months")
        .agg(F.count_distinct("url_id").alias("merchants"))
    )
