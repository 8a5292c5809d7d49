"""Nearest neighbours against the cosine of every pair."""

import numpy as np

from cinelake.operators.neighbors import nearest_neighbors


def true_neighbors(vectors, k):
    out = {}
    for name, vector in vectors.items():
        scores = []
        for other, row in vectors.items():
            if other != name and len(row) == len(vector):
                same = row == vector
                scores.append((-1.0 if same else -float(np.dot(vector, row) / np.linalg.norm(vector) / np.linalg.norm(row)), other))
        out[name] = sorted(scores)[:k]
    return out


def check(spark, vectors, least, **options):
    rows = [(name, vector) for name, vector in vectors.items()] + [("none", None), ("empty", []), ("zero", [0.0] * 16), ("hole", [None] + [1.0] * 15)]
    found = nearest_neighbors(spark.createDataFrame(rows, "movie_link string, embedding array<double>"), **options).toPandas()
    true = true_neighbors(vectors, 10)
    hits = total = 0
    assert set(found["movie_link"]) == {name for name, near in true.items() if near}
    for name, own in found.sort_values("rank").groupby("movie_link"):
        assert own["rank"].tolist() == list(range(1, len(true[name]) + 1)) and name not in set(own["neighbor"])
        pairs = [(-score, neighbor) for score, neighbor in zip(own["score"], own["neighbor"])]
        assert all(a[0] <= b[0] and (a[0] < b[0] or a[1] < b[1]) for a, b in zip(pairs, pairs[1:]))
        hits += len(set(own["neighbor"]) & {n for _, n in true[name]})
        total += len(true[name])
    assert hits >= least * total
    return found, hits / total


def test_neighbors_are_found_in_many_small_cells(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = {f"f{i:04}": (centres[i % 12] + rng.normal(size=16)).tolist() for i in range(1500)}
    check(spark, vectors, 0.95, cells=60)


def test_copies_other_lengths_and_few_films(spark):
    rng = np.random.default_rng(5)
    vectors = {f"f{i:03}": rng.normal(size=16).tolist() for i in range(90)}
    for i in range(20, 60):
        vectors[f"f{i:03}"] = vectors["f020"]
    for i in range(3):
        vectors[f"g{i}"] = rng.normal(size=4).tolist()
    vectors["alone"] = [1.0]
    found, _ = check(spark, vectors, 0.95)
    copies = found[found["movie_link"] == "f055"]
    assert copies["neighbor"].tolist() == [f"f{i:03}" for i in range(20, 30)] and (copies["score"] == 1.0).all()
    assert (found["movie_link"] == "g1").sum() == 2
    none = spark.createDataFrame([], "movie_link string, embedding array<double>")
    assert nearest_neighbors(none).count() == 0
