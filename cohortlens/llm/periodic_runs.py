"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words that are equal to those one period later, at least
``MIN_PERIODS`` periods long, which no neighbouring word extends.  Runs are
read off the suffixes of a text in alphabetical order.  Suffixes that begin
with the same words form nested intervals, which are visited from the longest
common beginning to the shortest, each with the list of its positions.  Where
two intervals meet, positions next to each other in the text form a maximal
pair if the words to their left differ, too: what follows them is equal for
exactly the common length.  If their distance is short against that length,
the pair is the whole run, and the distance its smallest period.  (A position
between them would show a smaller period, and a multiple of the period skips
such a position.)
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import windows

#: A run is at least this many words and this many periods long.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Words that the two positions of the shortest run have in common.
MIN_SHARED = min(max(MIN_WORDS, MIN_PERIODS * period) - period for period in range(1, MIN_WORDS + 1))

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``codes`` start, in their order; the length compared doubles in each step."""
    n = len(codes)
    ranks, length = np.unique(codes, return_inverse=True)[1] + 1, 1
    while True:
        later = np.zeros(n, dtype=np.int64)
        later[:-length] = ranks[length:]
        keys = ranks * (n + 1) + later
        order = np.argsort(keys, kind="stable")
        new = np.ones(n, dtype=np.int64)
        new[1:] += np.cumsum(np.diff(keys[order]) != 0)
        ranks = np.empty(n, dtype=np.int64)
        ranks[order] = new
        length *= 2
        if new[-1] == n or length >= n:
            return order


def shared_lengths(codes: list[int], order: list[int]) -> list[int]:
    """How many words each suffix has in common with the next one in order; 0 for the last."""
    n, shared, length = len(codes), [0] * len(codes), 0
    following, place = [n] * n, [0] * n
    for i in range(n - 1):
        following[order[i]] = order[i + 1]
        place[order[i]] = i
    for position in range(n):
        other = following[position]
        if other == n:
            length = 0
            continue
        end = n - max(position, other)
        while length < end and codes[position + length] == codes[other + length]:
            length += 1
        shared[place[position]] = length
        length = max(length - 1, 0)
    return shared


def _joined(one: list[int], two: list[int], shared: int, left: list[int], found: list[tuple[int, int, int]]) -> list[int]:
    """Both lists of positions as one; runs among pairs of neighbours from different lists go to ``found``."""
    into, new = (one, two) if len(one) >= len(two) else (two, one)
    places = [bisect(into, position) for position in new]
    for i, (position, place) in enumerate(zip(new, places)):
        pairs = []
        if place and (not i or places[i - 1] != place):
            pairs.append((into[place - 1], position))
        if place < len(into) and (i + 1 == len(new) or places[i + 1] != place):
            pairs.append((position, into[place]))
        for start, other in pairs:
            period = other - start
            if left[start] != left[other] and shared + period >= max(MIN_WORDS, MIN_PERIODS * period):
                found.append((start, shared + period, period))
    for position, place in zip(reversed(new), reversed(places)):
        into.insert(place, position)
    return into


def runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a text given as one number per word, by start, then period."""
    # All words of a run lie in three-word windows that occur three times or more, so other stretches hold no run.
    three = windows(codes.astype(np.uint64), 3)
    ordered = np.sort(three)
    frequent = ordered[2:][ordered[2:] == ordered[:-2]]
    if len(codes) < MIN_WORDS or not len(frequent):
        return []
    inside = np.zeros(len(codes) + 1, dtype=bool)
    starts = np.flatnonzero(np.isin(three, frequent))
    for i in range(3):
        inside[starts + i] = True
    # One word that occurs nowhere else stands for each stretch left out.
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    kept = np.flatnonzero(kept)
    part = np.append(codes, 0)[kept]
    gaps = np.flatnonzero(~inside[kept])
    part[gaps] = codes.max() + 1 + np.arange(len(gaps))

    order, words = sorted_suffixes(part).tolist(), part.tolist()
    left = [-1, *words]
    found: list[tuple[int, int, int]] = []
    intervals: list[tuple[int, list[int]]] = []
    for position, shared in zip(order, shared_lengths(words, order)):
        positions = [position]
        while intervals and intervals[-1][0] >= shared:
            length, before = intervals.pop()
            positions = _joined(before, positions, length, left, found)
        if shared >= MIN_SHARED:
            intervals.append((shared, positions))
    return sorted((int(kept[start]), length, period) for start, length, period in found)


def words_and_runs(text: bytes | None) -> tuple[list[bytes], list[tuple[int, int, int]]]:
    """The words of a text, parted by ASCII white space, and its runs."""
    words = (text or b"").split()
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    return words, runs(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that lie in a run after its first period."""
    if found:
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in found:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = compress(words, (np.cumsum(dropped[:-1]) == 0).tolist())
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, runs, collapsed) for every row of ``docs``.

    runs: start, length and period of each run, in words, by start, then
    period.  collapsed: the text with each run cut to its first period and one
    space between words.  Null, empty and blank texts have no runs and an empty
    collapsed text.  Repeated rows are judged each; other columns are ignored.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1):
                words, of_text = words_and_runs(text.as_py())
                found.append([dict(zip(("start", "length", "period"), run)) for run in of_text])
                texts.append(collapsed(words, of_text).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, RUNS), pa.array(texts, pa.string())], names=[id_col, "runs", "collapsed"]
            )

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(judged, f"`{id_col}` {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """The rows of ``periodic_runs`` with their runs counted, the most repetitive one, and digests of runs and text.

    The most repetitive run has the most periods; of equal ones it is the first,
    then that with the smaller period.  Without runs its columns are null.
    """
    # Runs come by start and period, so the first of equal ones stays.  Ratios are compared as products, which are exact.
    most = F.aggregate(
        "runs",
        F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period))
    others = [c for c in found.columns if c not in ("runs", "collapsed")]
    return found.select(*others, "runs", "collapsed", most.alias("most")).select(
        *others,
        F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
