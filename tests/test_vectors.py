"""Film vector jobs: reference SQL, blocked top-k search and estimator properties."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import data_root

from cinelake.operators import embeddings as emb
from cinelake.plans.vectors import jobs

SQL_NAMES = [
    "attach_vectors", "mean_profile", "weighted_profile", "content_recommend", "critic_content_recommend",
    "seen_unseen_similarity", "content_spearman", "davies_bouldin", "sample_per_cluster", "genre_points",
    "cluster_genre_share", "genre_cluster_share", "parquet_vectors",
]


def test_parquet_vectors_round_trip_is_bit_exact(spark, scratch_dir):
    root = data_root("odd")
    back = {r["movie_link"]: r["embedding"] for r in jobs.parquet_vectors(spark, root, out_dir=scratch_dir).collect()}
    orig = {r["movie_link"]: r["embedding"] for r in jobs.vectors(spark, root).collect()}
    assert back == orig and any(v is None for v in orig.values())


def test_blocked_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    profiles = [(f"p{i}", [float(x) for x in rng.normal(size=6)]) for i in range(9)] + [("zero", [0.0] * 6)]
    items = [(f"i{j:02d}", [float(x) for x in rng.normal(size=6)]) for j in range(40)] + [("null", None)]
    seen = [("p0", "i03"), ("p0", "i07"), ("p4", "i11")]
    pdf = spark.createDataFrame(profiles, "critic_name string, profile array<double>")
    idf = spark.createDataFrame(items, "movie_link string, embedding array<double>")
    sdf = spark.createDataFrame(seen, "critic_name string, movie_link string")
    got = emb.top_k_cosine(pdf, idf, sdf, 4, profiles_per_block=3, items_per_block=7).collect()
    expected = []
    for name, p in profiles:
        if not any(p):
            continue
        scores = []
        for link, v in items:
            if v is None or (name, link) in seen:
                continue
            cos = np.dot(p, v) / (np.linalg.norm(p) * np.linalg.norm(v))
            scores.append((-cos, link))
        for rank, (neg, link) in enumerate(sorted(scores)[:4], start=1):
            expected.append((name, rank, link, -neg))
    got_rows = sorted((r["critic_name"], r["rank"], r["movie_link"], r["score"]) for r in got)
    assert [g[:3] for g in got_rows] == [e[:3] for e in sorted(expected)]
    for g, e in zip(got_rows, sorted(expected)):
        assert g[3] == pytest.approx(e[3])


def test_average_rank_shares_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 5.0), ("b", 3.0)], "g string, v double")
    got = sorted((r["g"], r["v"], r["r"]) for r in emb.average_rank(df, ["g"], "v", "r").collect())
    assert got == [("a", 1.0, 1.0), ("a", 2.0, 2.5), ("a", 2.0, 2.5), ("a", 5.0, 4.0), ("b", 3.0, 1.0)]


def test_pca_coordinates_are_centred_uncorrelated_and_ordered(spark):
    root = data_root("sf0.01")
    rows = jobs.pca_project(spark, root).collect()
    x = np.array([r["x"] for r in rows])
    y = np.array([r["y"] for r in rows])
    assert abs(x.mean()) < 1e-9 and abs(y.mean()) < 1e-9
    assert abs(np.mean(x * y)) < 1e-9
    assert x.var() >= y.var()
    first = min(rows, key=lambda r: r["movie_link"])
    assert first["x"] >= 0 and first["y"] >= 0
    vecs = np.array([r["embedding"] for r in jobs.non_null_vectors(spark, root).orderBy("movie_link").collect()])
    centred = vecs - vecs.mean(axis=0)
    top = np.linalg.eigvalsh(np.cov(centred.T, bias=True))[::-1][:2]
    assert x.var() == pytest.approx(top[0], rel=1e-6) and y.var() == pytest.approx(top[1], rel=1e-6)


def planted(spark, groups=3, per=12, dim=5, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = np.zeros(dim)
        centre[g] = 10.0
        rows += [(f"g{g}_{i:02d}", [float(v) for v in centre + rng.normal(scale=0.1, size=dim)]) for i in range(per)]
    return spark.createDataFrame(rows, "movie_link string, embedding array<double>")


def test_kmeans_and_select_k_recover_planted_groups(spark):
    df = planted(spark)
    labels, _ = emb.kmeans_labels(df, 3)
    got = {}
    for r in labels.collect():
        got.setdefault(r["movie_link"].split("_")[0], set()).add(r["cluster"])
    assert all(len(v) == 1 for v in got.values()) and len(set.union(*got.values())) == 3
    scores = emb.select_k(df, k_values=range(2, 6))
    assert scores.where(F.col("best")).first()["k"] == 3


def test_davies_bouldin_matches_definition(spark):
    df = planted(spark).withColumn("cluster", F.substring("movie_link", 2, 1).cast("bigint"))
    got = emb.davies_bouldin(df).first()
    pts = {}
    for r in df.collect():
        pts.setdefault(r["cluster"], []).append(np.array(r["embedding"]))
    c = {k: np.mean(v, axis=0) for k, v in pts.items()}
    s = {k: np.mean([np.linalg.norm(p - c[k]) for p in v]) for k, v in pts.items()}
    expected = np.mean([max((s[i] + s[j]) / np.linalg.norm(c[i] - c[j]) for j in c if j != i) for i in c])
    assert got["clusters"] == 3 and got["davies_bouldin"] == pytest.approx(expected)


def test_mean_pool_ignores_batch_and_counts_tokens(spark):
    # made-up synopses for the test
    texts = spark.createDataFrame([("a", "Red boat, red SEA"), ("b", "red"), ("c", "   ")], "k string, t string")
    got = {r["k"]: r for r in emb.mean_pool_tokens(texts, "k", "t", dim=8).collect()}
    assert set(got) == {"a", "b"} and got["a"]["tokens"] == 4 and got["b"]["tokens"] == 1
    alone = emb.mean_pool_tokens(texts.where(F.col("k") == "b"), "k", "t", dim=8).first()
    assert alone["embedding"] == got["b"]["embedding"]
    assert all(math.isfinite(v) for v in got["a"]["embedding"])


def test_embed_catalog_keeps_every_film(spark, scratch_dir):
    root = data_root("odd")
    out = jobs.embed_catalog(spark, root, out_dir=scratch_dir)
    films = jobs.cleaning.clean_details(jobs.load(spark, root, "movie_details")).select("movie_link").distinct().count()
    assert out.count() == films and out.where(F.col("embedding").isNull()).count() == 0
