"""Roster ingestion with validation and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.roster import validation_reasons
from cohortlens.sources import sinks
from cohortlens.sources.tables import TableSource


def run_roster_ingest(spark: SparkSession, source: TableSource, output_root: str) -> DataFrame:
    """Load the roster with its schema, flag failing rows and quarantine them.

    Blank rows are dropped; every other row is written to ``roster`` with its
    failed checks in ``reasons``, and rows with any reason also go to
    ``roster_quarantine``.  Flagged rows stay in the roster because the
    report keeps them.  Returns the validated roster as written.
    """
    validated = validation_reasons(source.read(spark, "roster"))
    roster_path = f"{output_root}/roster"
    sinks.overwrite(validated, roster_path)
    written = spark.read.parquet(roster_path)
    sinks.overwrite(written.where(F.size("reasons") > 0), f"{output_root}/roster_quarantine")
    return written
