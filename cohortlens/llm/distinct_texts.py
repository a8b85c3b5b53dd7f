"""Texts behind their 64-bit keys, for operators that compare documents in pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.sinks import new_run_dir


def text_key(text: Column) -> Column:
    """A key that equal texts share; null for a null text.  Different texts of n share one with a chance of n**2 / 2**65."""
    return F.when(text.isNotNull(), F.xxhash64(text))


def texts_of(docs: DataFrame, keys: DataFrame, text_col: str = "text") -> DataFrame:
    """(key, text as bytes), one row for each value of ``keys.key`` among the documents, however many copies there are."""
    text = F.col(text_col)
    every = docs.where(text.isNotNull()).select(text_key(text).alias("key"), text.cast("binary").alias("text"))
    # Copies are folded before the shuffle, so a text that most documents share reaches the join once for each task.
    return every.groupBy("key").agg(F.first("text").alias("text")).join(keys.select("key").distinct(), "key", "left_semi")


def with_texts(pairs: DataFrame, texts: DataFrame, left: str, right: str) -> DataFrame:
    """``pairs`` with left_text and right_text, the texts of the keys in columns ``left`` and ``right``."""
    # Both joins read the texts in the same form, so Spark shuffles them once.
    return (
        pairs.alias("pairs")
        .join(texts.alias("a"), F.col(f"pairs.{left}") == F.col("a.key"))
        .join(texts.alias("b"), F.col(f"pairs.{right}") == F.col("b.key"))
        .select("pairs.*", F.col("a.text").alias("left_text"), F.col("b.text").alias("right_text"))
    )


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` from a table in the shared work folder; like a checkpoint, but compressed."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
