"""The new-merchant extract: stores whose first payment is recent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import payments
from cohortlens.sources import sinks
from cohortlens.sources.tables import TableSource


def run_new_merchant_extract(
    spark: SparkSession, source: TableSource, output_root: str, end_date: dt.date, months: int = 3
) -> DataFrame:
    """Write the stores first paying in the ``months`` months up to ``end_date``.

    Payments are read with their declared schema; the extract table is
    overwritten and returned as written.
    """
    extract = payments.new_merchants(source.read(spark, "payments"), end_date, months)
    path = f"{output_root}/new_merchants"
    sinks.overwrite(extract, path)
    return spark.read.parquet(path)
