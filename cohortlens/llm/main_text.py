"""The main text of web pages, found by a conditional random field over their blocks.

A page is read as a sequence of leaf blocks: stretches of text that no
block-level tag interrupts.  Each block has features of its ancestors (tags,
and words of their class, id and role) and of its text (length, share in
links, last character).  A linear chain over two labels, trained on labelled
pages, scores blocks and neighbours; Viterbi decoding finds the best labels of
a page as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.labelled_pages import labelled_pages

TRAINING_PAGES = 300

#: Comments, elements whose content is no text, declarations, tags, and a tag cut off by the page's end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*+(?:>|\Z)|</?\Z",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_IS_MAIN = re.compile(r"\bdata-main\b")
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br img input".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Block:
    text: str
    link_chars: int
    ancestors: tuple[str, ...]
    is_main: bool


@dataclass
class _Open:
    """Open elements, outermost first, with the features each one adds."""

    tags: list[str] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)

    def close(self, tag: str) -> None:
        if tag in self.tags:
            at = len(self.tags) - 1 - self.tags[::-1].index(tag)
            del self.tags[at:], self.features[at:]


@lru_cache(maxsize=4096)
def _element_features(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)) if "=" in attributes else ""
    found = [f"tag {tag}", *(f"name {w}" for w in re.findall(r"[a-z]+", names.lower()))]
    return (*found, "main") if _IS_MAIN.search(attributes) else tuple(found)


def blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order, white space collapsed, without those that have no text."""
    found: list[Block] = []
    opened, parts, linked, at = _Open(), [], 0, 0

    def end_block() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            features = tuple(dict.fromkeys(f for own in opened.features for f in own))
            found.append(Block(text, linked, tuple(f for f in features if f != "main"), "main" in features))
        parts, linked = [], 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * ("a" in opened.tags)
        at = m.end()
        if not (tag := (m["tag"] or "").lower()):
            continue
        if tag == "br":
            parts.append(" ")
        elif tag not in _INLINE:
            end_block()
        if m["end"]:
            opened.close(tag)
        elif tag not in _VOID:
            if tag not in _INLINE:
                opened.close("p")
            opened.tags.append(tag)
            opened.features.append(_element_features(tag, m["attributes"]))
    parts.append(html[at:])
    end_block()
    return found


def text_features(block: Block) -> tuple[str, ...]:
    links = block.link_chars / len(block.text)
    return (
        f"length {min(len(block.text).bit_length(), 10)}",
        f"links {0 if not links else 1 if links < 0.5 else 2}",
        f"last {'stop' if block.text[-1] in '.!?' else 'other'}",
    )


@dataclass
class BlockLabeller:
    """Weights of the chain; label 1 is main text.  A feature's weight speaks for label 1."""

    weights: dict[str, float]
    steps: np.ndarray
    _paths: dict[tuple[str, ...], float] = field(default_factory=dict)

    def labels(self, page: list[Block]) -> list[int]:
        """The best labels of a page's blocks (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        zero, one, before = 0.0, 0.0, []
        for block in page:
            path = self._paths.get(block.ancestors)
            if path is None:
                path = self._paths[block.ancestors] = sum(self.weights.get(f, 0.0) for f in block.ancestors)
            score = path + sum(self.weights.get(f, 0.0) for f in text_features(block))
            before.append((zero + stay0 < one + to0, zero + to1 < one + stay1))
            zero, one = max(zero + stay0, one + to0), max(zero + to1, one + stay1) + score
        label, out = int(one > zero), []
        for choice in reversed(before):
            out.append(label)
            label = int(choice[label])
        return out[::-1]

    def main_text(self, html: str | None) -> str:
        page = blocks(html or "")
        return " ".join(b.text for b, main in zip(page, self.labels(page)) if main)


def train_labeller(pages: list[str], rounds: int = 60, penalty: float = 0.002) -> BlockLabeller:
    """Maximizes the likelihood of the pages' labels; all pages take each step of the chain together."""
    read = [page for page in map(blocks, pages) if page]
    rows = [[(*b.ancestors, *text_features(b)) for b in page] for page in read]
    names = {f: i for i, f in enumerate(sorted({f for page in rows for b in page for f in b}))}
    longest = max(map(len, read))
    x = np.zeros((longest, len(read), len(names)), dtype=np.float32)
    y = np.zeros((longest, len(read)), dtype=np.int64)
    there = np.zeros((longest, len(read)), dtype=bool)
    for p, page in enumerate(rows):
        for i, own in enumerate(page):
            x[i, p, [names[f] for f in own]] = 1
            y[i, p], there[i, p] = read[p][i].is_main, True
    both = there[1:] & there[:-1]
    seen = np.array([[(both & (y[:-1] == a) & (y[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])

    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.full(w.shape, 1e-6), np.full(steps.shape, 1e-6)]
    for _ in range(rounds):
        scores = np.stack([np.zeros(there.shape), x @ w.astype(np.float32)], axis=2) * there[..., None]
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for i in range(1, longest):
            ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, :, None] + steps, axis=1)
            ahead[i] = np.where(there[i][:, None], ahead[i], ahead[i - 1])
        for i in range(longest - 2, -1, -1):
            back = np.logaddexp.reduce(steps + (behind[i + 1] + scores[i + 1])[:, None, :], axis=2)
            behind[i] = np.where(there[i + 1][:, None], back, 0)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        p = np.exp(ahead + behind - total[None, :, None])[..., 1] * there
        pairs = np.exp(ahead[:-1, :, :, None] + steps + (behind[1:] + scores[1:])[:, :, None, :] - total[None, :, None, None])
        slopes = (
            np.tensordot((p - y * there).astype(np.float32), x, 2) / len(read) + penalty * w,
            ((pairs * both[..., None, None]).sum(axis=(0, 1)) - seen) / len(read) + penalty * steps,
        )
        for values, slope, sums in zip((w, steps), slopes, speed):
            sums += slope**2
            values -= 0.5 * slope / np.sqrt(sums)
    return BlockLabeller({f: float(w[i]) for f, i in names.items()}, steps)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` with a column text: the main text's blocks, joined by one space.

    Character references are decoded and white space within a block becomes
    one space.  A null, empty or textless page has an empty text.  Without a
    ``labeller``, one is trained on the library's labelled pages.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller or train_labeller(labelled_pages(TRAINING_PAGES)))

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.main_text(html) for html in batch], dtype=object)

    return pages.withColumn("text", F.pandas_udf(extract, "string")(F.col(html_col)))
