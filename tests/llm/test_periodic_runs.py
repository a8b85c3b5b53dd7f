"""Periodic runs against trying every period at every word."""

import hashlib
import random

import numpy as np

from cohortlens.llm.periodic_runs import periodic_runs, run_digests, runs


def by_trying_every_period(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_trying_every_period():
    rng, total = random.Random(3), 0
    for _ in range(3000):
        words = rng.choices(range(rng.choice([1, 2, 3, 6])), k=rng.randrange(70))
        if len(words) > 10:
            start, period = rng.randrange(len(words) // 2), rng.randrange(1, 9)
            for i in range(start + period, min(len(words), start + period * rng.randrange(3, 9))):
                words[i] = words[i - period]
        expected = by_trying_every_period(words)
        total += len(expected)
        assert runs(np.array(words, dtype=np.int64)) == expected
    assert total > 1000


def test_long_texts():
    assert runs(np.zeros(50_000, dtype=np.int64)) == [(0, 50_000, 1)]
    assert runs(np.arange(50_000) % 9_000) == [(0, 50_000, 9_000)]


def test_odd_rows_keep_their_place(spark):
    texts = [(1, "a b " * 4 + "c"), (2, None), (3, ""), (4, " \n "), (5, "x"), (None, "ha\tha\nha ha  ha ha"), (5, "x"), (6, "é ü " * 6)]
    docs = spark.createDataFrame([(i, t, 7, "mine") for i, t in texts], "doc_id long, text string, runs int, start string")
    found = periodic_runs(docs)
    assert sorted(((r.doc_id or 0), [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()) == [
        (0, [(0, 6, 1)], "ha"), (1, [(0, 8, 2)], "a b c"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "x"), (5, [], "x"),
        (6, [(0, 6, 1)], "é ü"),
    ]
    rows = {r.doc_id: r for r in run_digests(found).collect()}
    assert tuple(rows[1])[1:6] == (1, 0, 8, 2, 4000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,8,2\n").hexdigest() and rows[1].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_digests(periodic_runs(docs.limit(0))).count() == 0


def test_most_repetitive_run_is_the_first_of_equal_ones(spark):
    text = "a b a b a b a b x " + "c d c d c d c d y " + "e e e e e e"
    row = run_digests(periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (row.n_runs, row.start, row.period, row.exponent_milli) == (3, 18, 1, 6000)
    row = run_digests(periodic_runs(spark.createDataFrame([(1, text[:-12])], "doc_id long, text string"))).first()
    assert (row.n_runs, row.start, row.period) == (2, 0, 2)
