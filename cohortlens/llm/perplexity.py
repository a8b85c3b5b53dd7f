"""Judging texts by their perplexity under a token model of trusted text.

The model is an interpolated modified Kneser-Ney model of token pairs.  How
often each pair occurs in the trusted texts is a distributed table, which grows
with them.  Only figures for each token, whose number the vocabulary bounds, and
the most frequent pairs are sent to all tasks; a text's other pairs are joined
with the table.  A document is kept if its perplexity is no higher than a
quantile of trusted documents in its language that the model hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.distinct_texts import stored
from cohortlens.llm.packing import TextEncoder, text_encoder
from cohortlens.llm.text_arrays import pieces

#: Token ids are below this; the last one stands before a text.
TOKENS = 1 << 16
#: A pair is frequent if it makes up this share of all or more, so there are at most FREQUENT such pairs.
FREQUENT = 1 << 20
#: Characters of text whose pairs are counted in one go.
COUNTED_TOGETHER = 1 << 22
#: Logarithms are summed as whole numbers of this unit, so that sums don't depend on the order of rows.
UNIT = 2.0**-24
#: One in so many trusted texts isn't counted, but sets the threshold.
HELD_OUT = 10
#: Bits of the filter that keeps most other texts out of the join with trusted ids; its size doesn't depend on the ids.
FILTER_BITS = 1 << 24


def token_pairs(encoder: TextEncoder, text: str | None) -> np.ndarray:
    """TOKENS * the token before + the token, for every token of a text."""
    tokens = np.frombuffer(encoder.encode(text or ""), dtype="<u4").astype(np.int64)
    return np.append(TOKENS - 1, tokens)[: len(tokens)] * TOKENS + tokens


def count_pairs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(pair, n): how often each token pair occurs in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder()
        for batch in batches:
            for part in pieces(batch, batch["text"].map(len), COUNTED_TOGETHER):
                pairs, n = np.unique(np.concatenate([token_pairs(encoder, text) for text in part["text"]]), return_counts=True)
                yield pd.DataFrame({"pair": pairs, "n": n})

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    return texts.mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """The modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, given how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(n) or 1.0 for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.9, 2.85])


def _units(logarithms: np.ndarray) -> np.ndarray:
    return np.rint(logarithms / UNIT).astype(np.int64)


def pair_model(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """What a pair adds to the logarithm of a text's probability, in UNITs.

    Every pair adds the first array's entry for the token before and the
    second one's for the token.  Pairs of the table (pair, n, gain) add gain, too.
    """
    of_count = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    before = counts.groupBy(F.shiftright("pair", 16).alias("token")).agg(F.sum("n").alias("total"), F.count("n").alias("pairs"), *of_count).toPandas()
    after = counts.groupBy((F.col("pair") % TOKENS).alias("token")).agg(F.count("n").alias("contexts")).toPandas()

    discounts = _discounts(*(before[f"n{k}"].sum() for k in (1, 2, 3, 4)))
    taken = before["n1"] * discounts[1] + before["n2"] * discounts[2] + (before["pairs"] - before["n1"] - before["n2"]) * discounts[3]
    totals, rest = np.ones(TOKENS), np.ones(TOKENS)
    totals[before["token"]], rest[before["token"]] = before["total"], np.maximum(taken / before["total"], 1e-9)

    contexts = np.zeros(TOKENS, dtype=np.int64)
    contexts[after["token"]] = after["contexts"]
    lower = _discounts(*((contexts == k).sum() for k in (1, 2, 3, 4)))[np.minimum(contexts, 3)]
    alone = (contexts - lower + max(lower.sum(), 1.0) / TOKENS) / max(contexts.sum(), 1)

    shared = counts.sparkSession.sparkContext.broadcast((discounts, totals, rest, alone))

    @F.pandas_udf("long")
    def gain(pairs: pd.Series, n: pd.Series) -> pd.Series:
        discounts, totals, rest, alone = shared.value
        first, token, n = pairs.to_numpy() // TOKENS, pairs.to_numpy() % TOKENS, n.to_numpy()
        backed_off = rest[first] * alone[token]
        return pd.Series(_units(np.log1p((n - discounts[np.minimum(n, 3)]) / totals[first] / backed_off)))

    return _units(np.log(rest)), _units(np.log(alone)), counts.withColumn("gain", gain("pair", "n"))


def score_perplexity(docs: DataFrame, trusted: DataFrame, text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with a column perplexity (per token) under the model of the ``trusted`` texts, in place of the text.

    Null and empty texts have none (null).  At most ``frequent`` pairs are sent to all tasks.
    """
    counts = stored(count_pairs(trusted, text_col), "token_pairs")
    before, alone, gains = pair_model(counts)
    is_frequent = F.col("n") * frequent >= (counts.agg(F.sum("n")).first()[0] or 0)
    known = gains.where(is_frequent).select("pair", "gain").toPandas().sort_values("pair")
    shared = docs.sparkSession.sparkContext.broadcast((before, alone, np.append(known["pair"], -1), np.append(known["gain"], 0)))

    @F.pandas_udf("tokens long, sum long, others array<long>")
    def looked_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, (before, alone, known, gain) = text_encoder(), shared.value
        for texts in batches:
            out = []
            for text in texts:
                pairs = np.sort(token_pairs(encoder, text))  # Neighbours are found faster one after the other.
                at = np.searchsorted(known[:-1], pairs)
                found = known[at] == pairs
                out.append((len(pairs), int((before[pairs // TOKENS] + alone[pairs % TOKENS] + np.where(found, gain[at], 0)).sum()), pairs[~found]))
            yield pd.DataFrame(out, columns=["tokens", "sum", "others"])

    told = docs.withColumn("_found", looked_up(F.col(text_col))).withColumn("_row", F.monotonically_increasing_id()).drop(text_col)
    told = stored(told, "looked_up_pairs")
    others = told.select("_row", F.explode("_found.others").alias("pair")).join(gains.where(~is_frequent), "pair")
    joined = told.join(others.groupBy("_row").agg(F.sum("gain").alias("_more")), "_row", "left")
    total = F.col("_found.sum") + F.coalesce("_more", F.lit(0))
    perplexity = F.when(F.col("_found.tokens") > 0, F.exp(-total * UNIT / F.col("_found.tokens")))
    return joined.withColumn("perplexity", perplexity).drop("_found", "_row", "_more")


def possibly_among(rows: DataFrame, id_col: str, ids: DataFrame, ids_col: str) -> DataFrame:
    """``rows`` without most of those whose id isn't in ``ids``; none whose id is there is lost."""

    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(FILTER_BITS))

    found = (
        ids.select(bit(ids_col).alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toPandas()
    )
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    table[found["word"]] = found["bits"]
    shared = rows.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def is_set(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return rows.where(is_set(bit(id_col)))


def judge_perplexity(
    docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per document: doc_id, lang, perplexity, threshold and kept.

    ``trusted_ids`` has the ids (column ``id_col``) of trusted documents.  The
    threshold is the given quantile of the trusted documents' perplexity in
    the document's language (null counts as one), or in all languages where
    it has none.  A tenth of the trusted texts isn't counted in the model, and
    the threshold is theirs if there are any: counted texts look more plausible
    than equally good other ones.  Documents without text are not kept.
    """
    ids = trusted_ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_trusted")).distinct()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.withColumn("held_out", F.xxhash64("text") % HELD_OUT == 0)
    # Joined by a shuffle at every size, so that a larger input behaves like a small one.
    trusted = possibly_among(rows, "doc_id", ids, "_trusted").join(ids.hint("merge"), F.col("doc_id") == F.col("_trusted"), "left_semi")
    scored = score_perplexity(rows, trusted.where(~F.col("held_out"))).checkpoint()
    known = scored.join(ids, F.col("doc_id") == F.col("_trusted"), "left_semi")

    def at(perplexity: Column) -> Column:
        return F.percentile_approx(perplexity, F.lit(quantile), F.lit(10_000))

    unseen = at(F.when(F.col("held_out"), F.col("perplexity")))
    by_lang = known.groupBy(F.col("lang").alias("_lang")).agg(unseen.alias("_own"))
    overall = known.agg(F.coalesce(unseen, at(F.col("perplexity"))).alias("_all"))
    told = scored.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left").join(F.broadcast(overall))
    return told.select(
        "doc_id", "lang", "perplexity", F.coalesce("_own", "_all").alias("threshold"),
        F.coalesce(F.col("perplexity") <= F.coalesce("_own", "_all"), F.lit(False)).alias("kept"),
    )
