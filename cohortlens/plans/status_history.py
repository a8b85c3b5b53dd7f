"""The stored history of merchant status: one row per roster merchant and run date, corrected as late sales arrive."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_OPTIONS, ReportOptions
from cohortlens.operators import activity, timeline
from cohortlens.plans.report import prepare
from cohortlens.sources import sinks
from cohortlens.sources.tables import TableSource

log = logging.getLogger(__name__)

HISTORY_COLUMNS = ["url_id", *timeline.JUDGED, "as_of"]


def read_history(spark: SparkSession, output_root: str) -> DataFrame:
    """The stored history, partitioned by run date."""
    return spark.read.parquet(f"{output_root}/merchant_status").select(*HISTORY_COLUMNS)


def _replace(rows: DataFrame, output_root: str, dates: list[dt.date] | None = None) -> None:
    written = sinks.replace_partitions(rows.repartitionByRange("as_of", "url_id"), f"{output_root}/merchant_status", HISTORY_COLUMNS, "as_of", dates)
    log.info("wrote %s/merchant_status: %d rows", output_root, written)


def store_history(
    spark: SparkSession, source: TableSource, output_root: str, first: dt.date, last: dt.date, known_at: dt.datetime, options: ReportOptions = DEFAULT_OPTIONS
) -> None:
    """Store the status for every run date in [first, last] as the recap rows recorded up to ``known_at`` tell it."""
    roster, sales, stores = (source.read(spark, name) for name in ("roster", "daily_sales", "stores"))
    prepared = prepare(roster, options)
    known = sales.where(F.col("recap_at") <= F.lit(known_at))
    paid = activity.paid_sales_between(known, stores, prepared, first - dt.timedelta(days=options.lookback_days), last)
    _replace(timeline.status_timeline(prepared, paid, first, last, options), output_root)


def refresh_history(
    spark: SparkSession, source: TableSource, output_root: str, first: dt.date, last: dt.date, known_at: dt.datetime, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Correct the stored history for recap rows recorded after ``known_at``; returns the judgements that changed.

    Only merchants with such rows are judged again, and only run dates with a
    change are written.  Both sides of a change follow from the recap alone, not
    from what is stored.  So a refresh that stopped part-way, or is repeated,
    finds the same changes and leaves the same history.
    """
    roster, sales, stores = (source.read(spark, name) for name in ("roster", "daily_sales", "stores"))
    prepared = prepare(roster, options)
    is_late = F.col("recap_at") > F.lit(known_at)

    def paid(rows: DataFrame) -> DataFrame:
        return activity.paid_sales_between(rows, stores, prepared, first - dt.timedelta(days=options.lookback_days), last)

    touched = prepared.join(paid(sales.where(is_late)).select("url_id").distinct(), "url_id", "left_semi")
    before, after = (timeline.status_timeline(touched, paid(rows), first, last, options) for rows in (sales.where(~is_late), sales))
    changes = timeline.changed_judgements(before, after).checkpoint()
    stored = read_history(spark, output_root).where(sinks.in_partitions_of(changes, "as_of"))
    is_changed = F.col("status_after").isNotNull()
    # Checkpointed, so that no partition is read while it is replaced.
    corrected = stored.join(changes, ["url_id", "as_of"], "left").select(
        "url_id", *(F.when(is_changed, F.col(f"{c}_after")).otherwise(F.col(c)).alias(c) for c in timeline.JUDGED), "as_of"
    ).checkpoint()
    _replace(corrected, output_root)
    return changes
