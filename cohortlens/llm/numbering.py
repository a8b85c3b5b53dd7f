"""Gapless numbers for the rows of large groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.sinks import shared_work_dir


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that counts 0, 1, 2, ... within each value of ``group``.

    The rows are checkpointed first, which fixes their partitions.  Each
    partition then numbers its own rows and starts where the partitions before
    it end, so a group that holds most rows is spread like all others.
    """
    shared_work_dir(rows.sparkSession)
    fixed = rows.checkpoint().withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        fixed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
        .select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    within = Window.partitionBy("_part", group).orderBy("_row")
    return (
        fixed.withColumn("_in_part", F.row_number().over(within) - 1)
        .join(first, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(name, F.col("_first") + F.col("_in_part"))
        .drop("_part", "_row", "_in_part", "_group", "_of", "_first")
    )
