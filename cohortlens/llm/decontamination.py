"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

Plain MinHash misses a short item in a long document, whose sets of shingles
have little in common.  Items are therefore partitioned by size, and each
partition is searched in windows of the documents that are only a few times as
long as its items.  A window and an item that agree on any of ``HASHES``
minima are compared exactly: the share of the item's five-word shingles that
the window has.

Blanks to fill in, tables and code repeat the same words many times.  A shingle
that occurred shortly before is therefore left out of items and documents
before they are measured and cut into windows, so that an item's length says
how many different shingles it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import each_words, mixed, windows, words

SHINGLE_WORDS = 5
#: An item that lies in a window is missed with a chance of at most (1 - 0.2) ** HASHES at a containment of 0.8.
HASHES = 32
#: Bits of the filter that tells tasks which minima any item has; its size doesn't depend on the items.
FILTER_BITS = 1 << 24
#: A shingle is left out if the same one begins up to this many words before it.
NEARBY_WORDS = 256

_FACTORS = np.random.default_rng(3).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def fresh(shingles: np.ndarray) -> np.ndarray:
    """Where the shingles are that don't repeat a nearby one."""
    order = np.argsort(shingles, kind="stable")
    repeats = (shingles[order[1:]] == shingles[order[:-1]]) & (np.diff(order) <= NEARBY_WORDS)
    if not repeats.any():
        return np.arange(len(shingles))
    new = np.ones(len(shingles), dtype=bool)
    new[order[1:][repeats]] = False
    return np.flatnonzero(new)


def size_class(shingles: int) -> int:
    """Items with 2**c to 2**(c+1) - 1 shingles are in class c."""
    return shingles.bit_length() - 1


def block_length(c: int) -> int:
    """Windows of a class are two neighbouring blocks of this many shingles, so each item of the class lies in one."""
    return 2 << c


def _minima(shingles: np.ndarray, block: int) -> np.ndarray:
    """For each block of a sequence of shingles, its minimum under every hash function."""
    blocks = -(-len(shingles) // block)
    low = np.full(blocks * block, shingles[-1] >> np.uint64(32), dtype=np.uint32)
    low[: len(shingles)] = shingles >> np.uint64(32)
    low = np.ascontiguousarray(low.reshape(blocks, block).T)
    return np.stack([(low * factor).min(axis=0) for factor in _FACTORS], axis=1)


def window_minima(shingles: np.ndarray, classes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Size class, block length and minima of each window of two blocks, for all ``classes`` in ascending order."""
    if not len(shingles) or not classes:
        return
    block = block_length(classes[0])
    minima = _minima(shingles, block)
    for c in range(classes[0], classes[-1] + 1):
        if c > classes[0]:  # a block of this class is two of the class before
            minima, block = np.minimum(minima[::2], minima[[*range(1, len(minima), 2), *[-1] * (len(minima) % 2)]]), 2 * block
        if c in classes:
            yield c, block, np.minimum(minima[:-1], minima[1:]) if len(minima) > 1 else minima


def _keys(minima: np.ndarray, c: int) -> np.ndarray:
    """One 64-bit key for each minimum, its hash function and size class."""
    return mixed(minima.astype(np.uint64) | (np.arange(HASHES, dtype=np.uint64) << np.uint64(32)) | np.uint64(c << 40))


def _positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for a key."""
    mask = np.uint64(FILTER_BITS - 1)
    return (keys & mask).astype(np.int64), ((keys >> np.uint64(32)) & mask).astype(np.int64)


def item_keys(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(key, item_id, shingles) for every minimum of every item; items without words have none."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for item_id, text in zip(batch["item_id"], batch["text"]):
                shingles = windows(words(text), SHINGLE_WORDS)
                if len(shingles):
                    c = size_class(len(fresh(shingles)))
                    shingles = np.unique(shingles)
                    keys = _keys(_minima(shingles, len(shingles)), c)[0]
                    out += [(key, item_id, shingles.tobytes(), c) for key in keys.view(np.int64).tolist()]
            yield pd.DataFrame(out, columns=["key", "item_id", "shingles", "size_class"])

    rows = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("item_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(signed, f"key long, item_id {items.schema[id_col].dataType.simpleString()}, shingles binary, size_class int")


def _filter_bits(keys: DataFrame) -> np.ndarray:
    """The filter of all item keys, gathered as at most ``FILTER_BITS`` / 64 words."""

    def set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.unique(np.concatenate(_positions(batch["key"].to_numpy(dtype=np.int64).view(np.uint64))))
            yield pd.DataFrame({"word": bits // 64, "bit": np.left_shift(np.int64(1), bits % 64)})

    found = keys.select("key").mapInPandas(set_bits, "word int, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    words64 = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    words64[found["word"]] = found["bits"]
    return np.unpackbits(words64.view(np.uint8), bitorder="little").view(bool)


def contained_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id and containment (the item's share of shingles).

    Case doesn't count.  An item under five words is one shingle and is found
    only in a text that consists of it.  Null and blank texts contain nothing
    and are contained nowhere.  Rows with the same ids are told once.
    """
    spark = docs.sparkSession
    keys = item_keys(items, item_id_col, item_text_col)
    classes = sorted(r["size_class"] for r in keys.select("size_class").distinct().collect())
    known = spark.sparkContext.broadcast(_filter_bits(keys))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = known.value
        for batch in batches:
            rows: list[int] = []
            found: list[np.ndarray] = []
            parts: list[bytes] = []
            for row, own_words in enumerate(each_words(batch["text"])):
                shingles = windows(own_words, SHINGLE_WORDS)
                at = fresh(shingles)
                for c, block, minima in window_minima(shingles[at], classes):
                    keys = _keys(minima, c)
                    one, two = _positions(keys)
                    hits = bits[one] & bits[two]
                    for window in np.flatnonzero(hits.any(axis=1)).tolist():
                        own = keys[window][hits[window]]
                        # What repeats a shingle from just before the window belongs to it, too.
                        part = slice(max(at[window * block] - NEARBY_WORDS, 0), at[min((window + 2) * block, len(at)) - 1] + 1)
                        rows += [row] * len(own)
                        found.append(own.view(np.int64))
                        parts += [shingles[part].tobytes()] * len(own)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[rows].reset_index(drop=True),
                "key": np.concatenate(found) if found else np.zeros(0, dtype=np.int64),
                "part": parts,
            })

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = []
            for item, part in zip(batch["shingles"], batch["part"]):
                item = np.frombuffer(item, dtype=np.uint64)
                shares.append(float(np.isin(item, np.frombuffer(part, dtype=np.uint64)).mean()))
            out = batch[["doc_id", "item_id"]].assign(containment=shares)
            yield out[out["containment"] >= threshold]

    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (items, item_id_col)))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    hits = rows.mapInPandas(look, f"doc_id {id_type}, key long, part binary")
    return (
        hits.join(keys.drop("size_class"), "key").select("doc_id", "item_id", "part", "shingles")
        .mapInPandas(compare, f"doc_id {id_type}, item_id {item_type}, containment double")
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )


def without_benchmark_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that contain an item; documents are told apart by id and text, so repeated ids do no harm."""
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = docs.select(key.alias("doc_id"), F.col(text_col).alias("text"))
    found = contained_items(rows, items, threshold).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, key == F.col("_found"), "left_anti")
