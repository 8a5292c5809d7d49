"""Co-actor graph jobs: reference SQL, brute-force checks and planted-community properties."""

import itertools
from collections import deque

import pytest
from pyspark.sql import functions as F
from support import data_root

from cinelake.operators import graph
from cinelake.plans.graph import jobs

SQL_NAMES = [
    "cooccurrence_graph", "node_degrees", "graph_summary", "build_actor_graph", "modularity", "community_stats",
    "top_nodes_per_community",
]


def edge_frame(spark, pairs):
    rows = [(min(a, b), max(a, b), w) for a, b, w in pairs]
    return spark.createDataFrame(rows, "src string, dst string, weight bigint")


def cliques(sizes, bridges):
    """Disjoint cliques named g<i>_<j>, plus bridge edges of weight 1 between them."""
    pairs = []
    for g, size in enumerate(sizes):
        members = [f"g{g}_{j:02d}" for j in range(size)]
        pairs += [(a, b, 3) for a, b in itertools.combinations(members, 2)]
    return pairs + [(a, b, 1) for a, b in bridges]


def brute_betweenness(pairs):
    adj = {}
    for a, b, _ in pairs:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    score = {}
    nodes = sorted(adj)
    for s in nodes:
        dist, sigma, order, preds = {s: 0}, {s: 1.0}, [], {s: []}
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    sigma[w] = 0.0
                    preds[w] = []
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = {v: 0.0 for v in order}
        for w in reversed(order):
            for v in preds[w]:
                c = sigma[v] / sigma[w] * (1 + delta[w])
                key = (min(v, w), max(v, w))
                score[key] = score.get(key, 0.0) + c
                delta[v] += c
    return {k: v / 2 for k, v in score.items()}


IRREGULAR = [("a", "b", 1), ("b", "c", 1), ("c", "d", 1), ("d", "a", 1), ("a", "c", 2), ("d", "e", 1),
             ("e", "f", 1), ("f", "g", 1), ("g", "e", 1), ("x", "y", 1), ("y", "y", 5)]


def test_components_and_largest_component(spark):
    e = edge_frame(spark, IRREGULAR)
    comps = {r["node"]: r["component"] for r in graph.connected_components(e).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "f": "a", "g": "a", "x": "x", "y": "x"}
    lc = graph.largest_component(e).collect()
    assert len(lc) == 9 and all(r["src"] != "x" for r in lc)


def test_induced_sample_keeps_isolated_nodes(spark):
    e = edge_frame(spark, IRREGULAR)
    rows = graph.induced_sample(e, max_nodes=4).collect()
    nodes = {r["src"] for r in rows if r["dst"] is None}
    assert len(nodes) == 4
    for r in rows:
        if r["dst"] is not None:
            assert r["src"] in nodes and r["dst"] in nodes


def test_induced_sample_of_chosen_nodes(spark):
    chosen = spark.createDataFrame([("x",), ("y",)], "node string")
    rows = graph.induced_sample(edge_frame(spark, IRREGULAR), max_nodes=4, nodes=chosen).collect()
    assert {r["src"] for r in rows if r["dst"] is None} == {"x", "y"}
    assert sorted((r["src"], r["dst"]) for r in rows if r["dst"] is not None) == [("x", "y"), ("y", "y")]


def test_sample_job_follows_seeded_order(spark):
    root = data_root("sf0.01")
    rows = jobs.induced_sample(spark, root).collect()
    sampled = {r["src"] for r in rows if r["dst"] is None}
    assert 0 < len(sampled) <= 1000
    lc_nodes = graph.nodes_of(jobs.largest_component(spark, root)).select("node")
    order = lc_nodes.orderBy(F.md5(F.concat(F.lit("42:"), "node")), "node").limit(len(sampled)).collect()
    assert {r["node"] for r in order} == sampled


def test_method_comparison_scores_three_methods(spark):
    found = {r["method"]: r for r in jobs.method_comparison(spark, data_root("sf0.001")).collect()}
    assert found.keys() == {"girvan_newman", "louvain", "fast_spectral"}
    assert found["louvain"]["modularity"] >= found["girvan_newman"]["modularity"] - 0.02


def test_extend_labels_votes_by_weight_and_opens_new_labels(spark):
    e = edge_frame(spark, [("a", "b", 5), ("a", "c", 1), ("b", "d", 1), ("c", "d", 1), ("p", "q", 1)])
    partial = spark.createDataFrame([("b", "L1"), ("c", "L2")], "node string, community string")
    got = {r["node"]: r["community"] for r in graph.extend_labels(e, partial).collect()}
    assert got["a"] == "L1" and got["d"] == "L1"
    assert got["p"] == got["q"] == "new:p"


def test_labels_spread_along_a_path_round_by_round(spark):
    e = edge_frame(spark, [("a", "b", 1), ("b", "c", 1), ("c", "d", 3), ("d", "e", 2), ("e", "f", 1)])
    partial = spark.createDataFrame([("a", "L1"), ("f", "L2")], "node string, community string")
    got = {r["node"]: r["community"] for r in graph.extend_labels(e, partial).collect()}
    assert got == {"a": "L1", "b": "L1", "c": "L1", "d": "L2", "e": "L2", "f": "L2"}


def test_modularity_does_not_sort_the_edges(spark, capsys):
    e = edge_frame(spark, [("a", "b", 1), ("b", "c", 2), ("c", "c", 1)])
    labels = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "node string, community bigint")
    graph.modularity(e, labels).explain()
    assert "ShuffledHashJoin [src" in capsys.readouterr().out


def test_null_models_keep_density_and_score_near_zero(spark):
    pairs = cliques([12, 12], [("g0_00", "g1_00")])
    e = edge_frame(spark, pairs)
    models = graph.null_model_edges(e, num_models=5).cache()
    per_model = {r["model"]: r["n"] for r in models.groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(per_model) == 5
    m = len(pairs)
    assert all(abs(n - m) <= 0.2 * m for n in per_model.values())
    assert models.where(F.col("src") >= F.col("dst")).count() == 0
    partition = graph.component_partition(e.where(F.col("weight") > 1))
    real = graph.modularity(e, partition).first()[0]
    scores = graph.null_modularity(graph.modularity_by_model(models, partition), "planted").first()
    assert real > 0.4 and abs(scores["mean_modularity"]) < 0.1


def test_json_report_round_trip(spark, scratch_dir):
    root = data_root("sf0.01")
    back = jobs.json_report_sink(spark, root, out_dir=scratch_dir).collect()
    e = jobs.edges(spark, root)
    part = graph.component_partition(e)
    stats = graph.community_stats(e, part).first()
    top = graph.top_nodes_per_community(e, part, 5, 5).orderBy("community", "rank").collect()
    assert len(back) == 1 and back[0]["method"] == "components"
    assert back[0]["num_communities"] == stats["num_communities"]
    assert back[0]["modularity"] == pytest.approx(stats["modularity"])
    assert [(t["movie"], t["weighted_degree"]) for t in back[0]["top_movies"]] == [
        (t["movie"], t["weighted_degree"]) for t in top
    ]


def test_components_of_many_small_batches(spark):
    edges = spark.range(0, 60_000, 1, 2).selectExpr("cast(id as string) src", "cast(id + 3 as string) dst", "1L weight")
    assert graph.connected_components(edges).select("component").distinct().count() == 3


def test_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(f"n{i:04}", f"n{i + 1:04}", 1) for i in range(400)], "src string, dst string, weight long")
    components = graph.connected_components(edges).collect()
    assert len(components) == 401 and {r["component"] for r in components} == {"n0000"}


def test_complete_graph_has_complete_baselines(spark):
    names = "abcde"
    edges = spark.createDataFrame([(a, b, 2) for i, a in enumerate(names) for b in names[i + 1 :]], "src string, dst string, weight long")
    rows = graph.null_model_edges(edges, num_models=3).collect()
    assert len({(r["model"], r["src"], r["dst"]) for r in rows}) == len(rows) == 30


def test_degrees_and_summary_read_every_edge_once(spark):
    edges = edge_frame(spark, [("a", "b", 2), ("a", "a", 1), ("b", "c", 4)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    degrees = graph.node_degrees(edges.mapInArrow(counted, edges.schema)).collect()
    assert {tuple(r) for r in degrees} == {("a", 2, 3), ("b", 2, 6), ("c", 1, 4)} and read.value == 3
    assert tuple(graph.graph_summary(edges.mapInArrow(counted, edges.schema)).first()) == (3, 3, 1.0, 7) and read.value == 6
