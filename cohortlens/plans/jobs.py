"""The batch jobs: daily cohort report, latest-period report, reruns and backfills.

A job reads its sources once: the prepared roster is checkpointed into the
shared work folder, the daily series is written first and the merchant
summary is computed from the written series, and the cohort report from the
written summary.  The three outputs therefore agree even if the sources change
while the job runs, and an executor lost late in the job never forces a
re-read of the sources.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_OPTIONS, ReportOptions
from cohortlens.operators import activity, cohort
from cohortlens.plans.report import build_report, prepare
from cohortlens.sources import sinks
from cohortlens.sources.schemas import COHORT_REPORT_COLUMNS, DAY_COLUMNS, SHEET_LABELS
from cohortlens.sources.tables import TableSource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutputs:
    """Locations a cohort job writes to; one root per job keeps jobs apart."""

    root: str

    @property
    def daily_activity(self) -> str:
        return f"{self.root}/daily_activity"

    @property
    def merchant_summary(self) -> str:
        return f"{self.root}/merchant_summary"

    @property
    def cohort_report(self) -> str:
        return f"{self.root}/cohort_report"

    @property
    def exports(self) -> str:
        return f"{self.root}/export"


@dataclass
class JobResult:
    report: DataFrame
    outputs: JobOutputs
    row_counts: dict[str, int] = field(default_factory=dict)


def sheet_summary(summary: DataFrame, as_of: dt.date, options: ReportOptions) -> DataFrame:
    """Merchant summary in the sheet's layout: day columns named by their date."""
    days = options.window_days(as_of)
    labels = dict(SHEET_LABELS["merchant_summary"])
    labels.update({c: d.isoformat() for c, d in zip(DAY_COLUMNS, days)})
    return summary.select(*[F.col(c).alias(labels.get(c, c)) for c in summary.columns])


def run_cohort_job(
    spark: SparkSession,
    source: TableSource,
    output_root: str,
    as_of: dt.date,
    options: ReportOptions = DEFAULT_OPTIONS,
    latest_only: bool = False,
    replace_snapshot: bool = False,
    export: bool = True,
) -> JobResult:
    """Compute and write daily activity, merchant summary and the cohort report.

    ``latest_only`` restricts the roster to its latest load period before
    any other step.  The report is appended to the history partitioned by
    ``collection_date``; with ``replace_snapshot`` the run date's partition
    is replaced instead, so reruns and restarts leave one snapshot.
    """
    shared_work = sinks.shared_work_dir(spark)
    log.info("cohort job as_of=%s latest_only=%s work=%s", as_of, latest_only, shared_work)
    roster = source.read(spark, "roster")
    sales = source.read(spark, "daily_sales")
    stores = source.read(spark, "stores")

    # One reading of each source: the prepared roster is snapshotted, and the
    # written daily series is the snapshot of the sales and the directory.
    prepared = prepare(roster, options, latest_only).checkpoint(eager=True)
    plan = build_report(roster, sales, stores, as_of, options, prepared=prepared)

    out = JobOutputs(output_root)
    counts: dict[str, int] = {}
    series = plan.daily_activity
    counts["daily_activity"] = sinks.overwrite(series, out.daily_activity)
    daily = spark.read.schema(series.schema).parquet(out.daily_activity)
    stats = activity.activity_stats_from_daily(daily, as_of, options)
    summary_plan = activity.merchant_summary(prepared, stats, options)
    counts["merchant_summary"] = sinks.overwrite(summary_plan, out.merchant_summary)
    summary = spark.read.parquet(out.merchant_summary)
    # The report (one row per cohort) is snapshotted so that the returned
    # rows stay valid after a later run overwrites the summary.
    report = cohort.cohort_report(summary, as_of, options).checkpoint(eager=True)
    if replace_snapshot:
        counts["cohort_report"] = sinks.replace_partitions(
            report, out.cohort_report, COHORT_REPORT_COLUMNS, "collection_date", [as_of]
        )
    else:
        counts["cohort_report"] = sinks.append_by_name(
            report, out.cohort_report, COHORT_REPORT_COLUMNS, "collection_date"
        )
    if export:
        # Sheet order: the grid by slug and day, the summary by slug, the
        # report by cohort (range-partitioned sorts, files in order).
        sinks.export_csv(
            spark.read.parquet(out.daily_activity).orderBy("url_id", "sales_date"),
            f"{out.exports}/daily_activity",
            SHEET_LABELS["daily_activity"],
        )
        sinks.export_csv(
            sheet_summary(summary.orderBy("url_id"), as_of, options), f"{out.exports}/merchant_summary", {}
        )
        sinks.export_csv(report.orderBy("cohort"), f"{out.exports}/cohort_report", SHEET_LABELS["cohort_report"])
    for name, n in counts.items():
        log.info("wrote %s: %d rows", name, n)
    return JobResult(report, out, counts)


def history_snapshot(spark: SparkSession, history_path: str, as_of: dt.date) -> DataFrame:
    """Rows of the report history for one collection date."""
    return (
        spark.read.parquet(history_path)
        .where(F.col("collection_date") == F.lit(as_of))
        .select(*COHORT_REPORT_COLUMNS)
    )


def run_snapshot_rerun(
    spark: SparkSession,
    source: TableSource,
    output_root: str,
    as_of: dt.date,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Rerun the cohort job for ``as_of`` replacing that date's report snapshot.

    Other collection dates in the history are untouched; daily activity and
    the merchant summary are overwritten.  Returns the history rows of
    ``as_of``.
    """
    result = run_cohort_job(spark, source, output_root, as_of, options, replace_snapshot=True)
    return history_snapshot(spark, result.outputs.cohort_report, as_of)
