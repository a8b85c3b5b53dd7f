"""Merchant identity: stores that belong to one merchant.

Stores are linked when they pay through the same billing account, or when a
roster row names a store id and a slug that the directory gives to another
store.  Groups are the connected components of these links.

Links are built as stars (every member of a billing account or slug group
points at the group's smallest id) rather than as all pairs, so an account
paying for many stores gives one edge per store.  Components are found by
``cohortlens.operators.components``, whose rounds grow with the logarithm of
the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.components import connected_components
from cohortlens.sources.sinks import shared_work_dir


def identity_edges(stores: DataFrame, payments: DataFrame, prepared: DataFrame) -> DataFrame:
    """Undirected store links, as (src, dst) star edges between known store ids.

    Billing accounts and slugs are one table of groups.  It is stored before it
    is joined to its own centers, so it is built once, and no task sorts for
    both steps at a time.  A slug links stores only if a roster row with a known
    store id names it and the directory has it.
    """
    shared_work_dir(stores.sparkSession)

    def members(rows: DataFrame, kind: str, name: str, node: str, listed: bool, in_directory: bool) -> DataFrame:
        return rows.where(F.col(name).isNotNull() & F.col(node).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(name).alias("name"), F.col(node).alias("node"),
            F.lit(listed).alias("listed"), F.lit(in_directory).alias("in_directory"),
        )

    named = members(payments, "billing", "billing_no", "store_id", True, True).unionByName(
        members(prepared, "slug", "url_id", "store_id", True, False)
    )
    known = named.join(stores.select(F.col("id").alias("node")), "node", "left_semi").select(*named.columns)
    groups = known.distinct().unionByName(members(stores, "slug", "url_id", "id", False, True)).checkpoint()
    centers = (
        groups.groupBy("kind", "name")
        .agg(F.min("node").alias("center"), F.max("listed").alias("listed"), F.max("in_directory").alias("in_directory"))
        .where(F.col("listed") & F.col("in_directory"))
        .select("kind", "name", "center")
    )
    return groups.join(centers, ["kind", "name"]).where(F.col("node") != F.col("center")).select(F.col("node").alias("src"), F.col("center").alias("dst"))


def identity_groups(stores: DataFrame, payments: DataFrame, prepared: DataFrame) -> DataFrame:
    """Stores in a merchant group of two or more: group id (smallest id) and size."""
    comps = connected_components(identity_edges(stores, payments, prepared))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").where(F.col("group_size") >= 2).select(
        F.col("node").alias("store_id"), F.col("component").alias("group_id"), "group_size"
    )
