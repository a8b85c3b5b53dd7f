"""Packing tokenized documents into training sequences of equal length.

Harmonic packing: a piece of a document belongs to class k if k pieces of its
length, but not k + 1, fit into a sequence, and a sequence of class k takes
exactly k pieces of that class.  Which sequence a piece goes to follows from
its number within the class alone, so all workers fill sequences at the same
time.  Documents are cut so that every piece nearly fills its k-th part.
"""

from __future__ import annotations

import base64
import json
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import text_arrays
from cohortlens.llm.distinct_texts import stored
from cohortlens.llm.numbering import numbered

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How that vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A piece may leave this share of its part of the sequence empty; beyond it, the document is cut once more.
MAX_GAP = 1 / 32
#: Words whose ids a task remembers.
REMEMBERED_WORDS = 400_000
#: Characters of text whose pieces are handed over in one go, which bounds the memory of long documents.
CUT_TOGETHER = 1 << 20


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIds(dict[str, bytes | None]):
    """Ids of a word with a space before it; None for words that white space touches, as they depend on their surroundings."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = None if not word or word[0].isspace() or word[-1].isspace() else _packed(self._encode(" " + word))
        return ids


class TextEncoder:
    """Token ids of texts as little-endian 32-bit numbers, by a byte-level BPE vocabulary of ranks.

    The tokenizer never joins a space to what stands before it, so the ids of
    a text are those of its words, each with the space before it.  Words recur,
    which makes looking them up much faster than encoding them again.

    The .json file beside the ranks, of the same name, describes the whole
    tokenizer.  It may add tokens that stand for a literal text, such as an end
    mark; texts that contain one are encoded by that tokenizer itself.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._ids = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        # Holds no reference to this object, so that both are freed as soon as a task ends.
        self._known = _WordIds(self._ids)
        self._tokenizer_file = os.path.splitext(ranks_file)[0] + ".json"
        with open(self._tokenizer_file, encoding="utf-8") as f:
            added = [re.escape(token["content"]) for token in json.load(f)["added_tokens"]]
        self._added = re.compile("|".join(added) or r"(?!)")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self._tokenizer_file)

    def _whole(self, text: str) -> bytes:
        return _packed(self._ids(text))

    def encode(self, text: str) -> bytes:
        if self._added.search(text):
            return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            ids = list(map(self._known.__getitem__, rest))
            if None not in ids:
                return self._whole(first) + b"".join(ids)
        return self._whole(text)


def text_encoder(ranks_file: str | None = None) -> TextEncoder:
    """The encoder of a vocabulary; by default that of ``RANKS_FILE`` in the folder that TOKENIZER_DIR names."""
    return TextEncoder(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """How a document is cut: whole sequences first, then the largest parts that its rest nearly fills."""
    full, rest = divmod(tokens, capacity)
    out = [capacity] * full
    while rest:
        k = capacity // rest
        part = capacity // k
        # The shortest pieces fill their parts well enough as they are.
        if k * MAX_GAP >= 1 or part - rest <= part * MAX_GAP:
            out.append(rest)
            break
        out.append(capacity // (k + 1))
        rest -= out[-1]
    return out


def pack(
    docs: DataFrame, capacity: int = 1024, end_id: int = 0, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and ids.

    Each document's ids, ``end_id`` last, are cut into pieces; start counts the
    ids before a piece and offset its place in the sequence.  ids has the
    piece's ids as little-endian 32-bit numbers, and ids_crc32 is over these.
    A sequence is the ids of its pieces by offset.  A null text is an empty one and
    gives ``end_id`` alone; repeated rows are packed each.  ``ranks_file``
    defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names;
    the tokenizer's .json file lies beside it.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(ranks_file)
        last = struct.pack("<I", end_id)
        for batch in (part for whole in batches for part in text_arrays.pieces(whole, whole["text"].map(len), CUT_TOGETHER)):
            rows, out = [], []
            for row, text in enumerate(batch["text"]):
                ids = encoder.encode(text) + last
                tokens, start = len(ids) // 4, 0
                for length in piece_lengths(tokens, capacity):
                    rows.append(row)
                    own = ids[4 * start : 4 * (start + length)]
                    out.append((start, length, zlib.crc32(own), tokens, capacity // length, own))
                    start += length
            pieces = pd.DataFrame(out, columns=["start", "length", "ids_crc32", "doc_tokens", "class", "ids"])
            pieces.insert(0, "doc_id", batch["doc_id"].iloc[rows].reset_index(drop=True))
            yield pieces

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = rows.mapInPandas(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, class int, ids binary")
    # Places are found without the ids, which join them at the end, so that these are shuffled once.
    cut_once = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    placed = numbered(cut_once.drop("ids"), "class", "number").withColumn("nth", F.floor(F.col("number") / F.col("class")))
    before = Window.partitionBy("class", "nth").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    found = placed.select(
        "piece", "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("nth") * (capacity + 1) + F.col("class")).alias("sequence_id"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )
    return found.join(cut_once.select("piece", "ids"), "piece").drop("piece")
