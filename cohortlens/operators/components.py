"""Connected components of a graph given as an edge table.

Two steps alternate until the edges stop changing.  The large-star step links
every larger neighbour of a node to the smallest node of its neighbourhood;
the small-star step does the same with the smaller neighbours and the node
itself.  Both keep the components, never add edges, and turn any graph, long
chains included, into stars around each component's smallest node in a number
of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.sinks import shared_work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(smallest, "src")
        .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    relinked = edges.join(smallest, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return relinked.unionByName(smallest.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge (src, dst); component = smallest node.

    Edges with a null end are ignored; a node linked only to itself is its own
    component.  Each round is checkpointed to the shared checkpoint folder,
    which cuts the lineage and survives lost executors.  Only a row count and
    a checksum of the edges reach the driver.
    """
    shared_work_dir(edges.sparkSession)
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct().checkpoint()
    loops = edges.where(F.col("src") == F.col("dst")).select("src")
    stars = edges.where(F.col("src") != F.col("dst"))
    seen = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        state = stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen = state
    members = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centers = stars.select("dst").unionByName(loops.select(F.col("src").alias("dst"))).distinct()
    alone = centers.join(members, centers["dst"] == members["node"], "left_anti")
    return members.unionByName(alone.select(F.col("dst").alias("node"), F.col("dst").alias("component")))
