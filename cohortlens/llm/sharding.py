"""Assigning documents to shards through a weighted tree of regions, racks and shards.

A key descends from the root: first it picks a region, then one of that
region's racks, then one of that rack's shards.  At each level every child
draws a number for the key, an exponential draw from a hash of the key and the
child's path divided by the child's total weight, and the smallest draw wins.
So each shard receives keys in proportion to its weight, and only the chosen
branch is looked at.

A draw depends only on the key, the path and the weight.  When weights change
within a region, keys move into or out of that region and within it, but not
between the others.  ``with_new_shard`` gives the new shard a region of its
own, so keys move only into that shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.numbering import numbered


@dataclass(frozen=True)
class Shard:
    shard: int
    rack: int
    region: int
    weight: float = 1.0


def layout(shards: int, shards_per_rack: int = 4, racks_per_region: int = 5) -> list[Shard]:
    """Equal shards 0 to ``shards`` - 1, filling one rack after the other."""
    return [Shard(i, i // shards_per_rack, i // (shards_per_rack * racks_per_region)) for i in range(shards)]


def with_new_shard(shards: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``shards`` and one more in a region of its own, which takes keys from all others but moves none between them."""
    number, rack, region = (max(ids) + 1 for ids in zip(*((s.shard, s.rack, s.region) for s in shards)))
    return [*shards, Shard(number, rack, region, weight)]


def _draw(key: Column, path: tuple[int, ...], weight: float) -> Column:
    # 53 bits of the hash give a number above 0 and at most 1.
    uniform = (F.shiftrightunsigned(F.xxhash64(key, *map(F.lit, path)), 11) + 1) * F.lit(2.0**-53)
    return F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(path[-1]).alias("child"))


def _descended(key: Column, leaves: dict[tuple[int, ...], float], depth: int) -> Column:
    """The last number of the leaf that ``key`` reaches; all leaves share the first ``depth`` numbers of their paths."""
    children: dict[tuple[int, ...], dict[tuple[int, ...], float]] = {}
    for path, weight in leaves.items():
        children.setdefault(path[: depth + 1], {})[path] = weight
    is_last = len(next(iter(leaves))) == depth + 1
    if len(children) == 1:
        return F.lit(next(iter(leaves))[-1]) if is_last else _descended(key, leaves, depth + 1)
    winner = F.least(*(_draw(key, child, sum(below.values())) for child, below in children.items()))["child"]
    if is_last:
        return winner

    def chosen(child: Column) -> Column:
        return F.coalesce(*(F.when(child == path[-1], _descended(key, below, depth + 1)) for path, below in children.items()))

    # The array binds the winner to a name, so its draws are made once.
    return F.get(F.transform(F.array(winner), chosen), F.lit(0))


def placed(key: Column, shards: Sequence[Shard]) -> Column:
    """The shard (int) that ``key`` descends to; null keys count as one key."""
    return _descended(key, {(s.region, s.rack, s.shard): s.weight for s in shards if s.weight > 0}, 0)


def assign_shards(
    docs: DataFrame, shards: Sequence[Shard], grown: Sequence[Shard], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its shard under ``shards`` and ``grown``, and its slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 16 for its header; a
    null text has none), text_crc32, shard, slot (0, 1, 2, ... within the
    shard) and grown_shard.  Rows with the same id, null ids included, share a
    shard; repeated rows get a slot each.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    rows = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        placed(key, shards).alias("shard"),
        placed(key, grown).alias("grown_shard"),
    )
    return numbered(rows, "shard", "slot").select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
