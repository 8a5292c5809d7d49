"""Pairs of items from shared groups: right sums for any blocks, and no shuffle that grows with the pairs."""

from itertools import combinations
from random import Random

from cinelake.operators import graph, similarity
from cinelake.operators.components import component_roots, spanning_edges
from cinelake.operators.pairs import paired_items


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange" in line]


def test_pairs_equal_brute_force_over_several_blocks(spark):
    random = Random(3)
    rows = [(random.randrange(30), f"f{random.randrange(25)}", float(random.randrange(1, 6))) for _ in range(400)]
    found = paired_items(spark.createDataFrame([*rows, (None, "f1", 1.0), (1, None, 1.0)], "u long, i string, r double"), "u", "i", "r", 2, block_rows=90, pack_rows=20)
    expected = {}
    for (u, a, x), (v, b, y) in combinations(rows, 2):
        if u == v and a != b:
            common, total = expected.get((min(a, b), max(a, b)), (0, 0.0))
            expected[min(a, b), max(a, b)] = common + 1, total + x * y
    assert {(r.item_a, r.item_b): (r.common, r.total) for r in found.collect()} == {k: v for k, v in expected.items() if v[0] >= 2}


def test_similar_films_are_found_without_a_shuffle_of_pairs(spark):
    ratings = spark.createDataFrame([(1, "a", 4.0), (1, "b", 3.0), (2, "a", 4.0), (2, "b", 3.0)], "user_id long, item string, rating double")
    pairs = similarity.item_similarity(ratings, 2)
    assert [(r.item_a, r.item_b, r.common_users, round(r.similarity, 9)) for r in pairs.collect()] == [("a", "b", 2, 1.0)]
    assert not [line for line in _exchanges(pairs) if "item_a" in line or "item_b" in line]


def test_film_links_are_found_without_a_shuffle_of_pairs(spark):
    edges = graph.cooccurrence_graph(spark.createDataFrame([("x", "a"), ("x", "a"), ("x", "b")], "actor string, film string"))
    assert {tuple(r) for r in edges.collect()} == {("a", "b", 2), ("a", "a", 1)}
    assert not [line for line in _exchanges(edges) if "dst" in line or "item_b" in line]


def test_few_edges_of_a_dense_graph_connect_the_same_nodes(spark):
    rows = [(f"{part}{a}", f"{part}{b}") for part in "xy" for a in range(30) for b in range(a + 1, 30)]
    edges = spark.createDataFrame(rows, "src string, dst string").coalesce(2)
    for most_nodes in (1000, 5):
        kept = spanning_edges(edges, most_nodes)
        assert {(r.node, r.root) for r in component_roots(kept).collect()} == {(f"{part}{a}", f"{part}0") for part in "xy" for a in range(30)}
    assert spanning_edges(edges).count() <= 2 * 58
