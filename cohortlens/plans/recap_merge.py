"""MERGE of recap rows into the current recap table, by key.

The current table is Parquet partitioned by ``sales_date``.  A merge reads
only the partitions of the days the new rows touch, keeps the latest version
of every key (``recap.latest_version``), and replaces just those partitions.
Because "latest version" is a maximum, merging batches in any order, or
merging a batch again after a restart, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import recap
from cohortlens.sources import sinks
from cohortlens.sources.tables import TableSource

CURRENT_COLUMNS = ["store_id", "outlet_id", "is_paid", "trx_count", "sales_amount", "recap_at", "sales_date"]


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    current = sinks.read_parquet_if_exists(spark, path)
    return None if current is None else current.select(*recap.RECAP_COLUMNS)


def merge_into(spark: SparkSession, updates: DataFrame, target_path: str) -> int:
    """Merge recap rows into the partitioned current table at ``target_path``.

    When the table exists, the merged partitions are checkpointed before the
    write, so the job never reads a partition it is replacing.  Rows are
    range-partitioned by (sales_date, store_id) before writing: each task
    writes few day folders, and a busy day is still split across tasks.
    Returns the rows written.
    """
    best = recap.current_recap(updates)
    current = read_current(spark, target_path)
    if current is not None:
        affected = current.where(sinks.in_partitions_of(recap.keyed_rows(updates), "sales_date"))
        best = recap.merge_recap(affected, best).checkpoint(eager=True)
    laid_out = best.repartitionByRange("sales_date", "store_id")
    return sinks.replace_partitions(laid_out, target_path, CURRENT_COLUMNS, "sales_date")


def run_recap_upsert(spark: SparkSession, source: TableSource, output_root: str) -> DataFrame:
    """Merge the recap table into the current recap at ``output_root``; returns the table."""
    sinks.shared_work_dir(spark)
    path = f"{output_root}/recap_current"
    merge_into(spark, source.read(spark, "daily_sales"), path)
    return spark.read.parquet(path).select(*recap.RECAP_COLUMNS)
