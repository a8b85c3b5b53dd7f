"""Writers for the job outputs.

Every writer returns the number of rows it wrote, measured with a Spark
``Observation`` during the write itself, so counting never re-runs the plan.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep snapshots and scratch tables there, so every executor can read
    them after a restart.  On a cluster the folder must be set on the
    session; only a local-mode session without one gets a fresh temporary
    folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="cohortlens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's outputs under the shared work folder."""
    return f"{shared_work_dir(spark).rstrip('/')}/cohortlens/{job}/{dt.date.today():%Y%m%d}-{uuid.uuid4().hex[:12]}"


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    Existence is asked of the path's Hadoop file system (local, HDFS or an
    object store alike) first, so a missing table is not a failed query.
    """
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` when nothing has been written there yet."""
    found = read_parquet_if_exists(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of its file system."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> int:
    """Replace the table at ``path`` with ``df``; returns the rows written."""
    counted, obs = _counted(df, "overwrite")
    w = counted.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return int(obs.get["rows"])


def append_by_name(df: DataFrame, path: str, columns: list[str], partition_by: str | None = None) -> int:
    """Append ``df`` to the table at ``path`` with columns in the table's order."""
    counted, obs = _counted(df.select(*columns), "append")
    w = counted.write.mode("append").format("parquet")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.save(path)
    return int(obs.get["rows"])


def replace_partitions(
    df: DataFrame, path: str, columns: list[str], partition_by: str, replaced: list[dt.date] | None = None
) -> int:
    """Overwrite the partitions present in ``df`` and those of ``replaced``; other partitions stay.

    Spark stages the new files and swaps whole partitions at commit, so a
    run stopped part-way leaves the previous partition contents, and running
    again with the same rows gives the same table.  A partition of ``replaced``
    without new rows is overwritten with no rows.
    """
    counted, obs = _counted(df.select(*columns), "replace")
    (
        counted.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .format("parquet")
        .save(path)
    )
    if replaced:
        new = {r[0] for r in df.select(partition_by).distinct().collect()}
        nothing = df.select(*columns).drop(partition_by).limit(0)
        for value in replaced:
            if value not in new:
                nothing.write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")
    return int(obs.get["rows"])


def in_partitions_of(changes: DataFrame, column: str) -> Column:
    """A filter for the partitions that ``changes`` touches.

    Their values, as few as there are partitions, become literals, so that a
    scan with this filter opens these partitions only.
    """
    values = [r[0] for r in changes.select(column).distinct().collect()]
    touched = F.col(column).isin([v for v in values if v is not None])
    return touched | F.col(column).isNull() if None in values else touched


def export_csv(df: DataFrame, path: str, labels: dict[str, str]) -> int:
    """Write ``df`` as CSV files with a header row, columns renamed to sheet labels.

    Files are written in parallel, one per partition, each with the header.
    Quotes inside a cell are doubled, as spreadsheets do, and spaces at its ends
    stay, so ``tables.read_csv`` gives every text back.  An empty text becomes an
    empty cell, like a null.
    """
    renamed = df.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])
    counted, obs = _counted(renamed, "export")
    counted.write.mode("overwrite").csv(
        path, header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return int(obs.get["rows"])
