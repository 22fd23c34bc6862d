"""Connected components against a plain union-find, long chains and hubs included."""

from __future__ import annotations

import random

from newsmetrics.operators.components import connected_components


def _expected(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def _found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.root for r in rows}


def test_random_graph_with_hub_loops_and_nulls(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    edges += [(7, n) for n in range(1000, 1200)] + [(3, 3), (None, 4), (5, None)] + [(9, 8), (8, 9), (9, 8)]
    assert _found(spark, edges) == _expected(edges)


def test_chain_of_a_thousand_links(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert set(_found(spark, edges).values()) == {0}


def test_no_edges(spark):
    assert _found(spark, []) == {}
