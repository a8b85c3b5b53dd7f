"""Spark session settings the jobs are designed for.

Adaptive execution re-plans joins and shuffles at run time: it coalesces
small shuffle partitions, splits skewed join partitions (the franchise store
with thousands of outlets), and switches to broadcast joins when a side turns
out small.  Size ``shuffle_partitions`` to the data: about one partition per
128-256 MB of shuffled data on a cluster, the core count locally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Snapshots written with checkpoint() are removed once no plan uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "cohortlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; cluster settings given at submit time win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a dimension table for broadcast after checking its row count.

    Beyond ``max_rows`` the table is returned unmarked and Spark plans an
    ordinary shuffle join.  The count runs one small job on the dimension.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def dealt_by(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt by ``columns`` into as many tasks as the session has shuffle partitions.

    Without a number, adaptive execution merges partitions by their compressed
    size.  Rows with many like values compress so well that sorting such a partition
    takes many times its size in memory.  Aggregates, joins and windows whose keys include
    ``columns`` need no further shuffle.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
