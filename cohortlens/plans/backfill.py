"""Backfill the report history with one snapshot per run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_OPTIONS, ReportOptions
from cohortlens.operators import activity, timeline
from cohortlens.plans.report import prepare
from cohortlens.sources import sinks
from cohortlens.sources.schemas import COHORT_REPORT_COLUMNS
from cohortlens.sources.tables import TableSource


def run_backfill(
    spark: SparkSession,
    source: TableSource,
    history_root: str,
    first: dt.date,
    last: dt.date,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the cohort report of every run date in [first, last] into the history.

    All dates are computed in one plan (see ``timeline.report_history``)
    over the whole roster and recap as they are now.  Each date's partition
    is replaced, so reruns and overlapping ranges leave one snapshot per
    date.  Returns the history rows of the range.
    """
    sinks.shared_work_dir(spark)
    roster = source.read(spark, "roster")
    sales = source.read(spark, "daily_sales")
    stores = source.read(spark, "stores")
    prepared = prepare(roster, options).checkpoint(eager=True)
    paid = activity.paid_sales_between(
        sales, stores, prepared, first - dt.timedelta(days=options.lookback_days), last
    )
    tl = timeline.status_timeline(prepared, paid, first, last, options)
    history = timeline.report_history(prepared, tl, options).checkpoint(eager=True)
    path = f"{history_root}/cohort_report"
    sinks.replace_partitions(history, path, COHORT_REPORT_COLUMNS, "collection_date", [first + dt.timedelta(days=i) for i in range((last - first).days + 1)])
    return (
        spark.read.parquet(path)
        .where((F.col("collection_date") >= F.lit(first)) & (F.col("collection_date") <= F.lit(last)))
        .select(*COHORT_REPORT_COLUMNS)
    )
