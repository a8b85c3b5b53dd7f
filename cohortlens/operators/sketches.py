"""Approximate aggregates for cheap dashboards over the full recap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trading_stores_by_day(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stores with paid rows per sales day (HyperLogLog++).

    Each task keeps one fixed-size sketch per day and merges sketches after
    the shuffle, so the cost does not grow with the number of stores.
    """
    return (
        sales.where((F.col("is_paid") == 1) & F.col("store_id").isNotNull() & F.col("sales_date").isNotNull())
        .groupBy("sales_date")
        .agg(F.approx_count_distinct("store_id", rsd=rsd).alias("trading_stores"))
    )


def avg_trx_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of merchants' mean daily transactions per cohort."""
    q = F.percentile_approx("avg_trx", [0.5, 0.9], accuracy)
    return (
        summary.where(F.col("cohort").isNotNull())
        .groupBy("cohort")
        .agg(q.alias("q"))
        .select("cohort", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def heavy_stores(sales: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Stores holding at least ``min_share`` of the paid recap rows, with their share.

    Row counts per store are combined map-side, so the heaviest store costs
    one partial count per task; the total is a scalar subquery.
    """
    rows = sales.where((F.col("is_paid") == 1) & F.col("store_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    per_store = rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
    return per_store.select("store_id", (F.col("n") / total).alias("est_share")).where(
        F.col("est_share") >= min_share
    )
