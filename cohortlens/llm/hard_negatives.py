"""Hard negatives for contrastive training: rows of other labels that score nearly as well as an anchor's positives.

Anchors and candidates meet in groups of bounded size, one task for each pair
of groups.  Within a group the anchors form a spanning tree of nearest points.
A candidate's score with an anchor differs from its score with the anchor's
parent by at most the distance between the two times the candidate's length.
So the parent's scores bound the anchor's, and only candidates whose bounds
reach into the window of wanted scores are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.distinct_texts import stored

#: Components are rounded down to this part of 1, so that scores are whole numbers and equal on every machine.
STEPS = 256
#: Rows in a group of candidates and in a group of anchors, about.
GROUP_ROWS = 2048
GROUP_ANCHORS = 1024

PAIR_COLUMNS = "anchor_id long, positive_id long, positive_score long, other_id long, score long"

#: Which candidates to score, from an anchor's number and the lower and upper bounds of all scores.
Choice = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Points in an order that puts parents first, the parent of each, and the distance to it; point 0 is the root."""
    squares = np.einsum("ij,ij->i", points, points)
    parents, distances = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.inf)
    order, waiting = [0], np.ones(len(points), dtype=bool)
    for _ in range(len(points) - 1):
        new = order[-1]
        waiting[new] = False
        apart = squares + squares[new] - 2 * (points @ points[new])
        nearer = waiting & (apart < distances)
        parents[nearer], distances[nearer] = new, apart[nearer]
        order.append(int(np.argmin(np.where(waiting, distances, np.inf))))
    distances[0] = 0
    return order, parents, np.sqrt(np.maximum(distances, 0))


def tree_scores(anchors: np.ndarray, candidates: np.ndarray, choice: Choice) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the candidates that ``choice`` picks by their bounds, and their exact scores."""
    if not len(anchors) or not len(candidates):
        return
    lengths = np.linalg.norm(candidates, axis=1)
    order, parents, edges = spanning_tree(anchors)
    # No partial sum passes the product of the lengths, so these types add up whole numbers exactly.
    largest = lengths.max() * np.linalg.norm(anchors, axis=1).max()
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    anchors, candidates = anchors.astype(kind), candidates.astype(kind)
    low, high = np.empty((2, len(anchors), len(candidates)))
    low[0] = high[0] = candidates @ anchors[0]
    for anchor in order:
        if anchor:
            # The slack covers the rounding of lengths, distances and bounds.
            reach = edges[anchor] * lengths * (1 + 1e-9) + 1 + largest * 1e-12
            np.subtract(low[parents[anchor]], reach, out=low[anchor])
            np.add(high[parents[anchor]], reach, out=high[anchor])
        chosen = np.flatnonzero(choice(anchor, low[anchor], high[anchor]))
        if 2 * len(chosen) > len(candidates):
            scores = (candidates @ anchors[anchor])[chosen]
        else:
            scores = candidates[chosen] @ anchors[anchor]
        low[anchor, chosen] = high[anchor, chosen] = scores
        yield anchor, chosen, scores.astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` best scores are, best first; of equal scores the smaller id comes first."""
    at = np.arange(len(scores))
    if len(at) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.lexsort((ids[at], -scores[at]))][:count]


def _points(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors in whole steps, one per row; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(STEPS * vectors.flatten().to_numpy().astype(np.float64))
    return out


def _meet(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, found: Callable[..., Iterator[tuple]]) -> DataFrame:
    """What ``found`` yields for each pair of a group of anchors and a group of rows, as ``PAIR_COLUMNS``."""
    anchor_groups, row_groups = (max(1, ceil(n / size)) for n, size in ((n_anchors, GROUP_ANCHORS), (n_rows, GROUP_ROWS)))

    def group(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def scored(some: pa.Table, others: pa.Table) -> pa.Table:
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (some, others))
        pairs = list(found(some, others, _points(some["vector"], width), _points(others["vector"], width)))
        columns = [np.concatenate(c) for c in zip(*pairs)] or [np.zeros(0, dtype=np.int64)] * 5
        return pa.table(columns, names=["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    left = anchors.withColumn("a", group(anchor_groups)).withColumn("r", every(row_groups))
    # Both sides come from one table; new names for the columns of one tell them apart.
    right = rows.select(*(F.col(c).alias(c) for c in rows.columns)).withColumn("r", group(row_groups)).withColumn("a", every(anchor_groups))
    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(scored, PAIR_COLUMNS)


def _first(pairs: DataFrame, count: int, *of: str) -> DataFrame:
    """The best ``count`` pairs of each group with their rank."""
    by_score = Window.partitionBy(*of).orderBy(F.desc("score"), "other_id")
    return pairs.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), up to ``negatives`` rows per positive.

    A score is the inner product of two vectors in steps of 1 / ``STEPS``.  An
    anchor's positives are the ``positives`` best other rows of its label.  The
    negatives of a positive are the best rows of other labels that score between
    ``percent`` of the positive's score.  Of equal scores the smaller id wins.

    Rows with a null id, label or vector take no part, nor do those whose vector has
    a null, a NaN or an infinite component, or is too long for scores of 64 bits.
    Of rows with the same id, the one with the smallest label, then vector, counts.
    A shorter vector counts as if it ended in zeros.  Other columns are ignored.
    """
    # A NaN is more than any number to Spark, and a null makes the sum null.
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * STEPS, F.lit(2.0)))
    given = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor")
    )
    usable = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (square < 2.0**61))
    every = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")
    anchors, others = every.where("is_anchor").drop("is_anchor"), every.drop("is_anchor")
    counts = every.agg(F.count_if("is_anchor"), F.count(F.lit(1))).first()

    def same_label(some: pa.Table, all_: pa.Table, points: np.ndarray, candidates: np.ndarray) -> Iterator[tuple]:
        ids, other_ids, labels, other_labels = (t[c].to_numpy() for c in ("id", "label") for t in (some, all_))

        def choice(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            fits = (other_labels == labels[anchor]) & (other_ids != ids[anchor])
            sure = low[fits]
            return fits & (high >= np.partition(sure, -positives)[-positives]) if len(sure) > positives else fits

        for anchor, chosen, scores in tree_scores(points, candidates, choice):
            at = best(other_ids[chosen], scores, positives)
            nothing = np.zeros(len(at), dtype=np.int64)
            yield nothing + ids[anchor], nothing, nothing, other_ids[chosen[at]], scores[at]

    def other_label(some: pa.Table, all_: pa.Table, points: np.ndarray, candidates: np.ndarray) -> Iterator[tuple]:
        ids, other_ids, labels, other_labels = (t[c].to_numpy() for c in ("id", "label") for t in (some, all_))
        windows = [[(p["id"], p["score"], -(-p["score"] * percent[0] // 100), p["score"] * percent[1] // 100) for p in of] for of in some["positives"].to_pylist()]

        def choice(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            least, most = min(w[2] for w in windows[anchor]), max(w[3] for w in windows[anchor])
            return (other_labels != labels[anchor]) & (high >= least) & (low <= most)

        for anchor, chosen, scores in tree_scores(points, candidates, choice):
            for positive, positive_score, least, most in windows[anchor]:
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                at = inside[best(other_ids[chosen[inside]], scores[inside], negatives)]
                same = np.ones(len(at), dtype=np.int64)
                yield same * ids[anchor], same * positive, same * positive_score, other_ids[chosen[at]], scores[at]

    nearest = _first(_meet(anchors, others, *counts, same_label), positives, "anchor_id")
    of_anchor = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    found = _first(_meet(anchors.join(of_anchor, "id"), others, *counts, other_label), negatives, "anchor_id", "positive_id")
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
