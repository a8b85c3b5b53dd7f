"""Quality rules on how much of a text repeats itself.

Rolling hashes give every run of n words a number.  Characters of words inside
runs that occur twice or more, and of lines that repeat an earlier line, count
as repeated.  A text fails if a share of its characters above the limit for
that n (or for lines) is repeated, or if it has too many symbols for its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import WHITE_SPACE, windows, word_bounds, word_hashes

#: For each n, the largest allowed share of characters in repeated runs of n words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
#: Symbols allowed for each word.
SYMBOL_LIMIT = 0.10
MIN_WORDS = 10
#: Words in repeated five-word runs, as a percentage of all words, that fail a text outright.
MAX_REPEAT_PERCENT = 20

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", *(f"dup_{n}_chars" for n in RUN_LIMITS)]


def in_repeated_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that the text has twice or more."""
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(hashes) > size:
        runs = windows(hashes, size)
        ordered = np.sort(runs)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(repeated):
            starts = np.flatnonzero(np.isin(runs, repeated))
            covered[starts] += 1
            np.add.at(covered, starts + size, -1)
    return np.cumsum(covered[:-1]) > 0


def measures(text: bytes | None) -> list[int]:
    """The ``MEASURES`` of one text; all zero for a null one."""
    text = text or b""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(data)
    # Every code point has one byte that doesn't continue another.
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    chars = points[ends] - points[starts]
    hashes = word_hashes(data, starts, ends, fold_case=False)
    covered = dict.fromkeys(RUN_LIMITS, in_repeated_runs(hashes, 5))
    if covered[5].any():  # else no longer run is repeated either
        covered |= {n: in_repeated_runs(hashes, n) for n in RUN_LIMITS if n > 5}

    seen: set[bytes] = set()
    lines, line_chars = 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            lines += 1
            line_chars += sum(len(w.decode()) for w in line.split())
        elif line.strip(WHITE_SPACE):
            seen.add(line)
    return [len(starts), int(chars.sum()), int(_IS_SYMBOL[data].sum()), lines, int(covered[5].sum()), line_chars, *(int(chars[c].sum()) for c in covered.values())]


def judge_repetition(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``MEASURES`` of each whole text, base_failed and kept; columns of these names are replaced.

    base_failed: under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` % of
    them in repeated five-word runs.  kept: neither that nor over any limit.
    Null and blank texts have no words and fail.
    """

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measures(t) for t in texts], columns=MEASURES)

    told = docs.withColumn("_told", measured(F.col(text_col).cast("binary")))
    told = told.withColumns({m: F.col(f"_told.{m}") for m in MEASURES}).drop("_told")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    over = [F.col(f"dup_{n}_chars") > limit * F.col("word_chars") for n, limit in RUN_LIMITS.items()]
    over += [F.col("dup_line_chars") > LINE_LIMIT * F.col("word_chars"), F.col("n_symbols") > SYMBOL_LIMIT * F.col("n_words")]
    fine = ~failed
    for rule in over:
        fine = fine & ~rule
    return told.withColumns({"base_failed": failed, "kept": fine})


def without_repetitive_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes all rules."""
    columns = docs.columns
    rows = docs.select(F.col(text_col).alias("text"), F.struct(*columns).alias("row"))
    return judge_repetition(rows).where("kept").select("row.*")
