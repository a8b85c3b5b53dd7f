"""Scoring texts for toxicity by weak supervision.

Voters are lexicon entries: words, and beginnings of longer words, that turn up
far more often in toxic than in other documents of a labelled sample.  A voter votes "toxic" for
texts that have such a word.  A generative model estimates from the votes
alone how often each voter is right in either class, and how voters go
together, so that several forms of one entry don't count as several votes.
Its posterior labels train the linear classifier that scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import mixed, word_bounds, word_hashes

#: Labelled documents that the voters and the classifier are fitted on, at most.
MAX_SAMPLE = 20_000
MAX_VOTERS = 400
#: Bytes of a beginning; only longer words have it.
BEGINNINGS = range(3, 9)
#: Least ratio of a voter's frequency in toxic texts to that in others.
MIN_RATIO = 50.0
#: Voters that correlate less than this, given the label, count as independent: words of one language always do a little.
MIN_CORRELATION = 0.5

_IS_GAP = np.ones(256, dtype=bool)
_IS_GAP[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)]] = False
_MASKS = {k: np.uint64((1 << (8 * k)) - 1) for k in BEGINNINGS}


def entries_of(text: bytes | None) -> np.ndarray:
    """A number for every word and every beginning of it, case folded; repeats included."""
    padded = (text or b"").lower() + bytes(8)
    data = np.frombuffer(padded, dtype=np.uint8)
    starts, ends = word_bounds(data, _IS_GAP)
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=padded, strides=(1,))[starts]
    return np.concatenate([word_hashes(data, starts, ends), *(mixed(eight[ends - starts > k] & mask) for k, mask in _MASKS.items())])


@dataclass(frozen=True)
class ToxicityModel:
    """Entries in ascending order, their weights and the bias of the linear classifier."""

    entries: np.ndarray
    weights: np.ndarray
    bias: float

    def votes(self, texts: pd.Series) -> np.ndarray:
        """Which entries (columns) each text has."""
        out = np.zeros((len(texts), len(self.entries)), dtype=bool)
        if len(self.entries):
            likely = np.zeros(1 << 16, dtype=bool)
            likely[self.entries >> np.uint64(48)] = True
            for row, text in enumerate(texts):
                found = entries_of(text)
                found = found[likely[found >> np.uint64(48)]]
                at = np.minimum(np.searchsorted(self.entries, found), len(self.entries) - 1)
                out[row, at[self.entries[at] == found]] = True
        return out

    def scores(self, texts: pd.Series) -> np.ndarray:
        return _logistic(self.votes(texts) @ self.weights + self.bias)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_posteriors(votes: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each text (row) is toxic, estimated from the votes without any labels."""
    # One more voter votes for texts in which no other finds anything.
    silent = ~votes.any(axis=1)
    votes = np.column_stack([votes, silent]).astype(np.float64)
    p = np.where(silent, 0.01, 0.9)
    for _ in range(rounds):
        share = np.clip(p.mean(), 1e-3, 0.999)
        # How often each voter votes in either class, with a prior that it seldom does.
        toxic = (p @ votes + 0.1) / (p.sum() + 1)
        other = ((1 - p) @ votes + 0.01) / ((1 - p).sum() + 1)
        expected = np.outer(p, toxic) + np.outer(1 - p, other)
        rest = votes - expected
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.maximum((rest.T @ rest) / np.outer(spread, spread), 0)
        together[together < MIN_CORRELATION] = 0
        # Voters that go together beyond what the label explains share one vote.
        alone = 1 / np.maximum(together.sum(axis=1), 1)
        # A voter that doesn't vote abstains: it may just not know the text's language.
        p = _logistic(votes @ (alone * np.log(toxic / other)) + np.log(share / (1 - share)))
    return p


def linear_classifier(votes: np.ndarray, labels: np.ndarray, penalty: float = 0.1, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on labels between 0 and 1, by Newton's method."""
    x = np.column_stack([votes, np.ones(len(votes))])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(rounds):
        p = _logistic(x @ w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
    return w[:-1], float(w[-1])


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the distinct texts of at most MAX_SAMPLE labelled documents, chosen by a hash of the id."""
    ids = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_SAMPLE)
    rows = docs.select(F.col("doc_id"), F.col("text").cast("binary").alias("text"))
    # Copies of one toxic text would make all its words look toxic.
    return rows.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))


def _voters(sample: DataFrame) -> np.ndarray:
    """Word beginnings that speak for toxic texts, at most MAX_VOTERS of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(entries_of(t)) for t in batch["text"]]
            toxic = np.repeat(batch["toxic"].to_numpy(dtype=bool), [len(f) for f in found])
            entries, at = np.unique(np.concatenate(found), return_inverse=True)
            n = np.bincount(at, minlength=len(entries))
            hits = np.bincount(at, weights=toxic, minlength=len(entries)).astype(np.int64)
            entries, n, hits = (np.append(x, y) for x, y in ((entries.view(np.int64), 0), (n, len(batch)), (hits, int(batch["toxic"].sum()))))
            yield pd.DataFrame({"entry": entries, "n": n, "hits": hits})

    counts = sample.mapInPandas(count, "entry long, n long, hits long").groupBy("entry").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).checkpoint()
    total = counts.where("entry = 0").first()
    if not total or not 0 < total["hits"] < total["n"]:
        return np.zeros(0, dtype=np.uint64)
    share = total["hits"] / total["n"]
    n, hits = F.col("n"), F.col("hits")
    rest = n - hits
    # n * KL divergence between the entry's share of toxic texts and that of all texts
    evidence = hits * F.log(hits / n / share) + F.when(rest > 0, rest * F.log(rest / n / (1 - share))).otherwise(0.0)
    ratio = (hits / total["hits"]) / ((rest + 0.5) / (total["n"] - total["hits"]))
    found = counts.where("entry != 0")
    sizes = found.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    best = (
        found.where(hits > 0).withColumn("evidence", evidence).where(ratio >= MIN_RATIO)
        .orderBy(F.desc("evidence"), "entry").limit(MAX_VOTERS).toPandas()
    )
    # Among m entries as frequent as this one, chance alone gives one with an evidence of log(m).
    as_frequent = dict(zip(sizes["n"], sizes["count"].cumsum()))
    best = best[best["evidence"] > np.log(best["n"].map(as_frequent).astype(float))]
    return np.sort(best["entry"].to_numpy(dtype=np.int64).view(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from documents (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Without labels of both kinds, it scores every text 0.5 or lower.
    """
    sample = _labelled(docs, labels)
    voters = ToxicityModel(_voters(sample), np.zeros(0), 0.0)
    if not len(voters.entries):
        return ToxicityModel(voters.entries, np.zeros(0), -3.0)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": [np.packbits(v).tobytes() for v in voters.votes(batch["text"])]})

    packed = sample.mapInPandas(vote, "votes binary").toPandas()["votes"]
    votes = np.unpackbits(np.frombuffer(b"".join(map(bytes, packed)), dtype=np.uint8).reshape(len(packed), -1), axis=1)[:, : len(voters.entries)]
    return ToxicityModel(voters.entries, *linear_classifier(votes, label_posteriors(votes)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column score from 0 to 1; null and empty texts are scored as texts without any entry."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return docs.withColumn("score", score(F.col(text_col).cast("binary")))
