"""Stream sources and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.sources import sinks
from cohortlens.sources.schemas import TABLES


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files of ``table`` landing in ``folder``, with the declared schema.

    ``file_glob`` selects the table's files when several tables share the
    folder (for example ``daily_sales*.parquet``).
    """
    reader = spark.readStream.schema(TABLES[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return sinks.read_parquet_if_exists(spark, path)


def merge_by_key(
    spark: SparkSession,
    changes: DataFrame,
    target: str,
    key: list[str],
    partition_col: str,
) -> int:
    """Upsert rows into the Parquet table at ``target``, partitioned by ``partition_col``.

    ``changes`` carries each changed key's full current value (as an update
    mode aggregate does), so replaying it is harmless.  Only the partitions
    the changes touch are read, merged and replaced; keys compare NULL-safe.
    """
    changes = merged = changes.checkpoint(eager=True)
    current = read_if_exists(spark, target)
    if current is not None:
        current = current.select(*changes.columns)
        affected = current.where(sinks.in_partitions_of(changes, partition_col))
        cond = [affected[k].eqNullSafe(changes[k]) for k in key]
        kept = affected.join(changes.select(*key), cond, "left_anti")
        merged = kept.unionByName(changes).checkpoint(eager=True)
    return sinks.replace_partitions(merged, target, merged.columns, partition_col)


def bucket(col: str, buckets: int) -> Column:
    """A stable bucket number of a key column, used to partition keyed targets."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def run_to_completion(
    df: DataFrame,
    checkpoint: str,
    output_mode: str,
    batch_fn: Callable[[DataFrame, int], None],
    name: str,
) -> StreamingQuery:
    """Process everything available now with ``batch_fn`` per micro-batch, then stop."""
    query = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
