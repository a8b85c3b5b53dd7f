"""Jobs that keep merchant tables: the onboarding sheet, repaired or brought up to date, the master table and the call list."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.followup import missing_sheet_rows, stores_to_call
from cohortlens.operators.merchant_master import merchant_master
from cohortlens.operators.recap import current_paid_rows
from cohortlens.operators.roster import ROSTER_COLUMNS, drop_blank_rows
from cohortlens.operators.roster_repair import repaired_roster
from cohortlens.plans.report import build_report
from cohortlens.sources import sinks
from cohortlens.sources.tables import TableSource

log = logging.getLogger(__name__)


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Overwrites the table at ``path``, logs the row count and returns the table."""
    log.info("wrote %s: %d rows", path, sinks.overwrite(rows, path))
    return spark.read.schema(rows.schema).parquet(path)


def run_roster_repair(spark: SparkSession, source: TableSource, output_root: str) -> DataFrame:
    """Write the repaired sheet to ``roster_repaired``; the roster itself stays as it is."""
    tables = [source.read(spark, name) for name in ("roster", "payments", "stores", "channels")]
    return _written(spark, repaired_roster(*tables), f"{output_root}/roster_repaired")


def run_merchant_master(spark: SparkSession, source: TableSource, output_root: str) -> DataFrame:
    """Overwrite the merchant master table with one wide row per store."""
    tables = [source.read(spark, name) for name in ("stores", "roster", "payments", "channels")]
    sales = current_paid_rows(source.read(spark, "daily_sales"))
    return _written(spark, merchant_master(*tables, sales), f"{output_root}/merchant_master")


def run_daily_followup(spark: SparkSession, source: TableSource, output_root: str, as_of: dt.date) -> DataFrame:
    """Overwrite the call list with the stores that need a call on ``as_of``."""
    payments, roster, sales, stores = (source.read(spark, name) for name in ("payments", "roster", "daily_sales", "stores"))
    summary = build_report(roster, sales, stores, as_of).merchant_summary
    calls = stores_to_call(payments, roster, current_paid_rows(sales), stores, summary, as_of)
    return _written(spark, calls, f"{output_root}/call_list")


def run_sheet_update(
    spark: SparkSession, source: TableSource, output_root: str, end_date: dt.date = dt.date(2023, 11, 30), months: int = 3
) -> DataFrame:
    """Write the sheet with a row for each newly paying merchant it lacks; rows that people typed stay as they are.

    ``onboarding_sheet`` keeps one version of the sheet per end date.  A version
    is replaced as a whole once all its rows are written, so a run that stops
    part-way changes nothing.  The roster itself is only read.
    """
    roster, payments, stores = (source.read(spark, name) for name in ("roster", "payments", "stores"))
    added = Observation("added")
    missing = missing_sheet_rows(roster, payments, stores, end_date, months).observe(added, F.count(F.lit(1)).alias("rows"))
    sheet = drop_blank_rows(roster.select(*ROSTER_COLUMNS)).unionByName(missing).withColumn("end_date", F.lit(end_date))
    path = f"{output_root}/onboarding_sheet"
    written = sinks.replace_partitions(sheet, path, sheet.columns, "end_date")
    log.info("wrote %s: %d rows, %d of them added", path, written, added.get["rows"])
    return spark.read.schema(sheet.schema).parquet(path).where(F.col("end_date") == F.lit(end_date)).select(*ROSTER_COLUMNS)
