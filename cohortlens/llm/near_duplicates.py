"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is a weighted set of its five-word shingles: occurrences times a
smoothed inverse document frequency.  Improved consistent weighted sampling
draws ``SAMPLES`` shingles from it, such that two documents draw the same with
a probability equal to their weighted Jaccard similarity.  Documents that
agree on all samples of a band meet in a bucket.  There every pair is compared
by exact weighted Jaccard similarity.  A large bucket is dealt into parts, and
each pair of parts is a group of its own: what two sets of texts share is one
matrix product, so a pair costs little, and no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.distinct_texts import text_key, texts_of
from cohortlens.llm.text_arrays import each_words, mixed, windows
from cohortlens.operators.components import connected_components
from cohortlens.sources.sinks import shared_work_dir

SHINGLE_WORDS = 5
BANDS, BAND_SIZE = 12, 3
SAMPLES = BANDS * BAND_SIZE
#: A bucket is dealt into parts of about so many texts or words, whichever makes more parts.
PART_TEXTS, PART_WORDS = 512, 200_000
#: Shingles that are compared in one matrix product.
COMPARED_TOGETHER = 4096
#: Document frequencies are counted in this many cells; shingles that share a cell share a weight.
FREQUENCY_CELLS = 1 << 18
#: Keeps the weight of a shingle that most documents have at over nine tenths of a rare one's.
SMOOTHING = 1000

_rng = np.random.default_rng(11)
_MULTIPLIERS = _rng.integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The draws' random numbers come from tables of this many bits, at a place that a hash of the shingle says.
TABLE_BITS = 14
_R = _rng.gamma(2, 1, 1 << TABLE_BITS).astype(np.float32)
_INVERSE_R = 1 / _R
_LOG_C = np.log(_rng.gamma(2, 1, 1 << TABLE_BITS)).astype(np.float32)
_BETA = _rng.random(1 << TABLE_BITS, dtype=np.float32)
DRAWN_TOGETHER = 1024


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype(np.int64)


def weighted_shingles(own_words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text's words in ascending order and their TF-IDF weights."""
    ordered = np.sort(windows(own_words, SHINGLE_WORDS))
    first = np.flatnonzero(np.append(ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1]))
    shingles, counts = ordered[first], np.diff(np.append(first, len(ordered)))
    return shingles, counts.astype(np.float32) * idf[_cells(shingles)]


def sample(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One number for each of the ``SAMPLES`` consistent samples of a weighted set."""
    every = np.arange(SAMPLES)
    least, drawn = np.full(SAMPLES, np.inf, dtype=np.float32), np.zeros(SAMPLES, dtype=np.uint64)
    for i in range(0, len(shingles), DRAWN_TOGETHER):
        part, logs = shingles[i : i + DRAWN_TOGETHER], np.log(weights[i : i + DRAWN_TOGETHER])
        cell = ((part * _MULTIPLIERS[:, None]) >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        beta = _BETA[cell]
        t = np.floor(logs * _INVERSE_R[cell] + beta)
        draws = _LOG_C[cell] - _R[cell] * (t - beta + 1)
        # Shingles are in order, so the smallest one wins a tie everywhere.
        at = draws.argmin(axis=1)
        lower = draws[every, at] < least
        least = np.where(lower, draws[every, at], least)
        drawn = np.where(lower, part[at] + t[every, at].astype(np.int64).view(np.uint64), drawn)
    return drawn


def occurrences(own_words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number and a weight for each occurrence of a shingle.

    The n-th occurrences of a shingle in two texts have the same number, so the
    weight of the numbers that both have is the sum of their smaller weights.
    """
    ordered = np.sort(windows(own_words, SHINGLE_WORDS))
    nth = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    return np.where(nth > 0, mixed(ordered + nth.astype(np.uint64)), ordered), idf[_cells(ordered)].astype(np.float64)


def similarities(left: list[tuple[np.ndarray, np.ndarray]], right: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weighted Jaccard similarity of each left text with each right one: the sum of smaller weights over that of larger ones."""
    sides = []
    for texts in (left, right):
        sides.append((np.concatenate([n for n, _ in texts]), np.repeat(np.arange(len(texts)), [len(n) for n, _ in texts])))
    common = np.intersect1d(sides[0][0], sides[1][0])
    weights = np.zeros(len(common))
    found = []
    for numbers, rows in sides:
        at = np.minimum(np.searchsorted(common, numbers), max(len(common) - 1, 0))
        has = common[at] == numbers if len(common) else np.zeros(len(numbers), dtype=bool)
        order = np.argsort(at[has], kind="stable")
        found.append((at[has][order], rows[has][order]))
        if numbers is sides[0][0]:
            weights[at[has]] = np.concatenate([w for _, w in left])[has]
    shared = np.zeros((len(left), len(right)))
    for i in range(0, len(common), COMPARED_TOGETHER):
        width, tables = min(COMPARED_TOGETHER, len(common) - i), []
        for (at, rows), texts in zip(found, (left, right)):
            first, end = np.searchsorted(at, (i, i + width))
            tables.append(np.zeros((len(texts), width)))
            tables[-1][rows[first:end], at[first:end] - i] = 1
        shared += (tables[0] * weights[i : i + width]) @ tables[1].T
    sums = [np.array([w.sum() for _, w in texts]) for texts in (left, right)]
    return shared / (sums[0][:, None] + sums[1] - shared)


def linked(alike: np.ndarray) -> list[tuple[int, int]]:
    """(member, first member) for the other members of each class of a symmetric matrix of links."""
    out, unseen = [], np.ones(len(alike), dtype=bool)
    for first in range(len(alike)):
        reached = np.array([first] if unseen[first] else [], dtype=np.int64)
        unseen[first] = False
        while len(reached):
            reached = np.flatnonzero(alike[reached].any(axis=0) & unseen)
            unseen[reached] = False
            out += [(i, first) for i in reached.tolist()]
    return out


def inverse_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The smoothed inverse document frequency of each cell, counted over all documents.

    At most ``FREQUENCY_CELLS`` sums reach the driver, whatever the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(FREQUENCY_CELLS, dtype=np.int64), 0
        for batch in batches:
            n += len(batch)
            for own_words in each_words(batch["text"]):
                found[_cells(np.unique(windows(own_words, SHINGLE_WORDS)))] += 1
        cells = np.flatnonzero(found)
        yield pd.DataFrame({"cell": np.append(cells, -1), "n": np.append(found[cells], n)})

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    sums = texts.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = max(int(sums.loc[sums["cell"] == -1, "n"].sum()), 1)
    sums, df = sums[sums["cell"] >= 0], np.ones(FREQUENCY_CELLS)
    df[sums["cell"]] = sums["n"]
    return np.log(total / df + SMOOTHING).astype(np.float32)


def _buckets(docs: DataFrame, idf, text_col: str) -> DataFrame:
    """(bucket, parts, key): each distinct text in its buckets that hold other texts; buckets of the same texts count once."""

    def banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            keys, sizes, found = [], [], []
            for key, own_words in zip(batch["key"], each_words(batch["text"])):
                shingles, weights = weighted_shingles(own_words, idf.value)
                if len(shingles):
                    keys.append(key)
                    sizes.append(len(own_words))
                    rows = sample(shingles, weights).reshape(BANDS, BAND_SIZE)
                    found.append(mixed(windows_of_rows(rows) + bands).view(np.int64))
            yield pd.DataFrame({
                "key": np.repeat(np.array(keys, dtype=np.int64), BANDS), "words": np.repeat(np.array(sizes, dtype=np.int64), BANDS),
                "bucket": np.concatenate(found) if found else np.zeros(0, dtype=np.int64),
            })

    text = F.col(text_col)
    rows = docs.where(text.isNotNull()).select(text_key(text).alias("key"), text.cast("binary").alias("text"))
    members = rows.mapInPandas(banded, "key long, words long, bucket long").distinct().checkpoint()
    parts = F.greatest(F.ceil(F.col("n") / PART_TEXTS), F.ceil(F.col("words") / PART_WORDS))
    # Texts that resemble each other meet in most bands.
    buckets = (
        members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("words"), F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("texts"))
        .where("n > 1").groupBy("n", "words", "texts").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.least("n", parts).cast("int").alias("parts"))
    )
    return members.join(buckets, "bucket").select("bucket", "parts", "key").checkpoint()


def windows_of_rows(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix of samples."""
    out = rows[:, 0].copy()
    for i in range(1, rows.shape[1]):
        out = mixed(out) + rows[:, i]
    return out


def near_duplicate_links(docs: DataFrame, threshold: float = 0.8, text_col: str = "text") -> DataFrame:
    """(node, component) of the text keys that are similar to another text, directly or through others."""
    spark = docs.sparkSession
    shared_work_dir(spark)
    idf = spark.sparkContext.broadcast(inverse_frequencies(docs, text_col))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part", kind="stable")
        keys, n = group["key"].to_numpy(), int((group["part"] == group["low"]).sum())
        alike = np.zeros((len(keys), len(keys)), dtype=bool)
        if group["low"].iloc[0] == group["high"].iloc[0]:
            texts = [occurrences(own_words, idf.value) for own_words in each_words(group["text"])]
            alike = similarities(texts, texts) >= threshold
        elif 0 < n < len(keys):
            texts = [occurrences(own_words, idf.value) for own_words in each_words(group["text"])]
            alike[:n, n:] = similarities(texts[:n], texts[n:]) >= threshold
            alike |= alike.T
        return pd.DataFrame([(keys[i], keys[j]) for i, j in linked(alike)], columns=["src", "dst"], dtype=np.int64)

    members = _buckets(docs, idf, text_col)
    part, other = F.pmod(F.xxhash64("key", "bucket"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = members.select("bucket", "key", part.alias("part"), other.alias("other")).select(
        "bucket", "key", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    groups = dealt.join(texts_of(docs, members, text_col), "key").groupBy("bucket", "low", "high")
    return connected_components(groups.applyInPandas(compare, "src long, dst long"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id (the smallest id of its class) and class_size (documents).

    Equal texts are one class, blank ones too.  A document with a null text is
    alone in its class.  Texts under five words are compared as one shingle.
    Repeated rows are returned as often as they came; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("key"))
    classes = near_duplicate_links(docs, threshold, text_col)
    keys = rows.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    placed = keys.join(classes, keys["key"] == classes["node"], "left").withColumn("component", F.coalesce("component", "key"))
    sums = placed.groupBy("component").agg(F.min("first").alias("class_id"), F.sum("n").alias("class_size"))
    told = placed.select("key", "component").join(sums, "component").select("key", "class_id", "class_size")
    return rows.join(told, "key", "left").select(
        "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; documents with a null text stay."""
    has_text, doc_id = F.col(text_col).isNotNull(), F.col(id_col)
    rows = docs.where(has_text).select(
        text_key(F.col(text_col)).alias("key"), F.struct(doc_id.isNull(), doc_id.alias("id")).alias("order"), F.struct(*docs.columns).alias("row")
    )
    one_each = rows.groupBy("key").agg(F.min("order").alias("order"), F.min_by("row", "order").alias("row"))
    classes = near_duplicate_links(docs, threshold, text_col)
    orders = rows.groupBy("key").agg(F.min("order").alias("order"))
    first = classes.join(orders, classes["node"] == orders["key"]).groupBy("component").agg(F.min(F.struct("order", "node")).alias("kept"))
    others = classes.join(first, "component").where(F.col("node") != F.col("kept.node")).select(F.col("node").alias("key"))
    return one_each.join(others, "key", "left_anti").select("row.*").unionByName(docs.where(~has_text))
