"""Words and word windows of a text as arrays of 64-bit hashes.

Texts come as UTF-8 bytes (``F.col("text").cast("binary")``).  Words are runs
of bytes other than ASCII white space.  A word's hash depends on its bytes
alone, so equal words have equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

WHITE_SPACE = b" \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(WHITE_SPACE)] = True

#: Bytes of short texts that are hashed in one go.
HASHED_TOGETHER = 1 << 15

_ODD = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


@lru_cache(maxsize=1)
def _powers_of_two_size(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    one = np.ones(1, dtype=np.uint64)
    return tuple(
        np.concatenate([one, np.cumprod(np.full(size, base, dtype=np.uint64))])
        for base in (_ODD, pow(_ODD, -1, 2**64))
    )


_largest = 1 << 16


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _largest
    while _largest < n:
        _largest *= 2
    return _powers_of_two_size(_largest)


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers after which every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(data: np.ndarray, is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of a text given as a uint8 array; ``is_gap`` says which bytes part words."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~is_gap[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """One hash per word; with ``fold_case`` A-Z count as a-z."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    powers, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * powers[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts])


def words(text: bytes | None, fold_case: bool = True) -> np.ndarray:
    """The word hashes of a whole text; none for a null or blank text."""
    data = np.frombuffer(text or b"", dtype=np.uint8)
    return word_hashes(data, *word_bounds(data), fold_case)


def each_words(texts: Iterable[bytes | None], fold_case: bool = True) -> Iterator[np.ndarray]:
    """``words`` of each text in turn; short texts are hashed together, which is faster."""
    waiting: list[bytes] = []
    size = 0

    def hashed() -> Iterator[np.ndarray]:
        data = np.frombuffer(b"\n".join(waiting), dtype=np.uint8)
        starts, ends = word_bounds(data)
        hashes = word_hashes(data, starts, ends, fold_case)
        ends_of_texts = np.cumsum([len(t) + 1 for t in waiting])
        first = 0
        for end in np.searchsorted(starts, ends_of_texts).tolist():
            yield hashes[first:end]
            first = end

    for text in texts:
        waiting.append(text or b"")
        size += len(waiting[-1])
        if size > HASHED_TOGETHER:
            yield from hashed()
            waiting, size = [], 0
    if waiting:
        yield from hashed()


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words; a shorter text is a single run, an empty one has none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= _STEP
        out += hashes[i : i + n]
    return mixed(out)


def pieces(batch: pd.DataFrame, sizes: pd.Series, most: int) -> Iterator[pd.DataFrame]:
    """``batch`` in consecutive parts, none larger than ``most`` by more than its last row."""
    for _, part in batch.groupby(np.cumsum(sizes.to_numpy(dtype=np.int64)) // most):
        yield part
