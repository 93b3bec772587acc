"""Graph and tree jobs against brute force on small graphs built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.operators import graph
from shelfmark.operators import hierarchy


def test_pagerank_matches_power_iteration(spark):
    n = 7
    links = [(0, 1), (1, 2), (2, 0), (3, 2), (4, 3), (4, 0), (5, 4)]  # node 6 and 1 .. dangling handled
    nodes_df = spark.createDataFrame([(i,) for i in range(n)], "id long")
    links_df = spark.createDataFrame(links, "src long, dst long")
    got = {r.id: r.score for r in graph.pagerank(nodes_df, links_df, rel_tol=1e-9).collect()}
    out = {u: [v for s, v in links if s == u] for u in range(n)}
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = sum(pr[u] for u in range(n) if not out[u])
        new = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for u in range(n):
            for v in out[u]:
                new[v] += 0.85 * pr[u] / len(out[u])
        pr = new
    for i in range(n):
        assert got[i] == pytest.approx(pr[i], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0)


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (12, 11), (20, 20), (30, 31), (31, 32), (32, 30), (5, 40), (40, 6)]
    nodes = sorted({x for e in edges for x in e} | {50, 51})
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {x: min(y for y in nodes if find(y) == find(x)) for x in nodes}
    got = graph.connected_components(spark.createDataFrame([(x,) for x in nodes], "id long"),
                                     spark.createDataFrame(edges, "u long, v long"))
    assert {r.id: r.component for r in got.collect()} == want


def test_ancestors_depth_with_conflicts_and_cycles(spark):
    # Made-up category rows: a chain, a conflicting father, a cycle, a dangling father.
    rows = [(1, "root", None), (2, "a", 1), (3, "b", 2), (4, "c", 3), (5, "x", 2), (5, "x2", 9),
            (6, "y", 5), (7, "p", 8), (8, "q", 7), (10, "d", 99)]
    cat = spark.createDataFrame(rows, "id_category long, category_name string, id_category_father long")
    anc = {(r.id_category, r.id_ancestor): r.distance for r in hierarchy.category_ancestors(cat).collect()}
    assert anc[(4, 1)] == 3 and anc[(4, 3)] == 1
    assert (7, 7) in anc and anc[(7, 7)] == 2
    assert anc[(10, 99)] == 1
    assert anc[(6, 9)] == 2
    depth = {r.id_category: (r.top_id, r.depth) for r in hierarchy.category_depth(cat).collect()}
    assert depth[4] == (1, 3) and depth[1] == (1, 0)
    assert depth[5] == (None, None) and depth[6] == (None, None)
    assert depth[7] == (None, None)
    assert depth[10] == (99, 1)


def test_subtree_counts(spark):
    cat = spark.createDataFrame([(1, "r", None), (2, "a", 1), (3, "b", 1)],
                                "id_category long, category_name string, id_category_father long")
    pc = spark.createDataFrame([(100, 2), (100, 3), (101, 3), (102, 1), (103, 77)],
                               "id_product long, id_category_son long")
    got = {r.id_category: (r.n_direct, r.n_subtree)
           for r in hierarchy.category_subtree_product_counts(cat, pc).collect()}
    assert got == {1: (1, 3), 2: (1, 1), 3: (2, 2)}


def test_two_hop_and_reciprocal(spark):
    product = spark.createDataFrame([(1, "A1"), (2, "A2"), (3, "A3"), (4, None)], "id_product long, asin string")
    similar = spark.createDataFrame([(1, "A2"), (2, "A3"), (2, "A1"), (3, "A3"), (3, "ZZ"), (1, "A2")],
                                    "id_product long, asin_similar string")
    hop = {r.id_product: (r.n_one, r.n_two) for r in graph.two_hop_counts(product, similar).collect()}
    assert hop == {1: (1, 2), 2: (2, 2), 3: (0, 0), 4: (0, 0)}
    pairs = [tuple(r) for r in graph.reciprocal_pairs(product, similar).collect()]
    assert pairs == [(1, 2)]
    assert graph.similar_pagerank(product, similar).agg(F.sum("score")).first()[0] == pytest.approx(1.0)
