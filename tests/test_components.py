"""Connected components against a union-find over the same edges."""

import random

from cohortlens.operators import components


def _union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def _components(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r["node"]: r["component"] for r in components.connected_components(df).collect()}


def test_long_chain_in_random_order_is_one_group(spark, monkeypatch):
    names = random.Random(5).sample(range(10_000), 1000)
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: rounds.append(1) or step(e))
    got = _components(spark, list(zip(names, names[1:])))
    assert set(got) == set(names) and set(got.values()) == {min(names)}
    assert len(rounds) <= 24


def test_random_graphs_stars_loops_and_repeats(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += [(1000, 1000), (2000, 2001), (2000, 2001), (2001, 2000)] + [(3000, 3000 + i) for i in range(1, 50)]
    assert _components(spark, edges) == _union_find(edges)


def test_nulls_and_no_edges(spark):
    assert _components(spark, [(None, 1), (2, None)]) == {}
    assert _components(spark, []) == {}
