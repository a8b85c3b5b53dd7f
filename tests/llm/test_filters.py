"""Extraction, URL rules, repetition rules, toxicity and perplexity on small made-up inputs."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import main_text, queries, toxicity
from cohortlens.llm.labelled_pages import labelled_pages
from cohortlens.llm.perplexity import judge_perplexity, score_perplexity
from cohortlens.llm.repetition_rules import judge_repetition, without_repetitive_texts
from cohortlens.llm.url_rules import RULE_SCHEMA, judge_urls
from tests.compare import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_main_text_labels_new_pages():
    labeller = main_text.train_labeller(labelled_pages(main_text.TRAINING_PAGES))
    right = total = 0
    for page in labelled_pages(100, seed=77):
        blocks = main_text.blocks(page)
        right += sum(label == b.is_main for label, b in zip(labeller.labels(blocks), blocks))
        total += len(blocks)
    assert right > 0.97 * total


def test_main_text_decodes_and_survives_broken_pages(spark):
    pages = {
        1: '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>one\n <b>tw</b>o<br>three &lt;4</p></article><footer>end</footer>',
        2: '<article><script>var t = "</p>";</script><p>cut off here and <a href="x',
        3: "", 4: None, 5: "<<<>>", 6: "<p>" + "long text " * 30_000,
    }
    df = spark.createDataFrame([(i, h, "mine") for i, h in pages.items()], "page_id int, html string, text string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(df).collect()}
    assert got[1] == "A & B one two three <4" and got[2] == "cut off here and"
    assert got[3] == got[4] == "" and len(got[6]) == 299_999


def _judged(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return (host, path, best[0] + best[1], best[2]) if best else (host, path, None, "allow")


@pytest.mark.parametrize("rows_per_sweep", [1_000_000, 7])
def test_url_rules_equal_trying_every_rule(spark, rows_per_sweep):
    rng = random.Random(4)
    hosts = ["a.com", "b.a.com", "com", "x.org", "A.Com", "org", "", "xa.com", "a.com:80"]
    paths = ["", "/", "/a", "/a/b", "/a/bc", "/ab", "/b?q=/a", "/a#x", "/é"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + [None, "", "no scheme", "x://", "http://a.com\n/a"]
    rules = [("com", "/", "allow"), ("a.com", "/a", "block"), ("a.com", "/a/b", "allow"), ("b.a.com", "", "block"), ("org", "/a", "block")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("old"))
    got = judge_urls(df, spark.createDataFrame(rules, RULE_SCHEMA), rows_per_sweep=rows_per_sweep).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == _judged(r["url"], rules), r["url"]


def test_no_urls_and_no_rules(spark):
    none = spark.createDataFrame([], "url string")
    assert judge_urls(none, spark.createDataFrame([("a", "", "block")], RULE_SCHEMA)).count() == 0
    one = spark.createDataFrame([("http://a/b",)], "url string")
    assert judge_urls(one, spark.createDataFrame([], RULE_SCHEMA)).first()["verdict"] == "allow"


def _measured(text):
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(covered)


def test_repetition_equals_counting_by_hand(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdé", k=rng.randint(0, 60))).replace("d", "d\n") for _ in range(80)]
    texts += [None, "", " \n\t ", "a b\n\na b\na b ", "#|<> $%&*", "x\u00a0y z", "wort " * 20_000, " ".join(str(i) for i in range(30_000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("n_words", F.lit("old"))
    for r in judge_repetition(df).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _measured(r["text"])
        assert not (r["base_failed"] and r["kept"])
    kept = without_repetitive_texts(df)
    assert kept.columns == df.columns and texts[-1] in {r["text"] for r in kept.collect()}


def test_toxicity_on_held_out_documents(spark):
    scored = queries.document_toxicity(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").select("doc_id", "toxic")
    n = {(r["toxic"], r["predicted"]): r["count"] for r in scored.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) <= 0.04 * n[0, 0]


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "word")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score_toxicity(docs, model).collect())


def test_perplexity_tells_bad_documents(spark):
    judged = queries.document_perplexity(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").select("doc_id", "quality")
    n = {(r["quality"], r["kept"]): r["count"] for r in judged.join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert n[1, True] > 0.98 * (n[1, True] + n[1, False]) and n[0, False] > 0.8 * (n[0, True] + n[0, False])


def test_perplexity_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "en", "plain text"), (1, "en", "plain text"), (2, None, None), (None, "xx", ""), (3, "fr", "\u4e2d\U0001f600")], "doc_id long, lang string, text string")
    got = judge_perplexity(docs, spark.createDataFrame([(1,), (None,)], "doc_id long")).collect()
    assert len(got) == 5 and [r["kept"] for r in got if r["doc_id"] == 1] == [True, True]
    assert all(not r["kept"] for r in got if r["perplexity"] is None)


def test_perplexity_knows_letters_and_word_order(spark):
    good = "старый дом стоит у реки и ждёт весны. the old house by the river waits for spring."
    # Made up for the test: the same letters moved on by 24 places, and the same words in another order.
    moved = "".join(chr(ord(c) + 24) if ord(c) > 127 else c for c in good)
    shuffled = " ".join(sorted(good.split(), key=lambda w: w[::-1]))
    docs = spark.createDataFrame([(0, good), (1, moved), (2, shuffled)], "doc_id long, text string")
    trusted = docs.where("doc_id = 0").unionByName(spark.createDataFrame([(9, good + " " + good)], "doc_id long, text string"))
    found = {r["doc_id"]: r["perplexity"] for r in score_perplexity(docs, trusted).collect()}
    assert 1.5 * found[0] < min(found[1], found[2])
    joined = {r["doc_id"]: r["perplexity"] for r in score_perplexity(docs, trusted, frequent=0).collect()}
    assert joined == found
