"""Corpus preparation jobs over a folder of tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import contained_items
from cohortlens.llm.main_text import extract_main_text
from cohortlens.llm.near_duplicates import near_duplicate_classes
from cohortlens.llm.packing import pack
from cohortlens.llm.perplexity import judge_perplexity
from cohortlens.llm.repetition_rules import judge_repetition
from cohortlens.llm.sharding import assign_shards, layout, with_new_shard
from cohortlens.llm.toxicity import fit_toxicity, score_toxicity
from cohortlens.llm.url_rules import RULE_SCHEMA, judge_urls

SHARDS = 40
SEQUENCE_TOKENS = 1024
SIMILARITY = 0.8
#: Host, path prefix and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by their ids, whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document by its id, and its shard once there is one more."""
    shards = layout(SHARDS)
    placed = assign_shards(_table(spark, tables_dir, "documents"), shards, with_new_shard(shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"), SIMILARITY)


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), SIMILARITY)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    judged = judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), spark.createDataFrame(URL_RULES, RULE_SCHEMA))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; labels of held-out documents aren't used."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it is kept."""
    judged = judge_repetition(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences."""
    return pack(_table(spark, tables_dir, "documents"), SEQUENCE_TOKENS).drop("ids")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of documents labelled as good, and whether it is kept."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return judge_perplexity(_table(spark, tables_dir, "documents"), trusted)
