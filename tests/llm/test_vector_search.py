"""Vector searches against scoring every pair."""

import numpy as np
import pytest

from cinelake.llm import exact_search, hard_negatives
from cinelake.llm.vector_blocks import whole_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, part string"


@pytest.fixture(scope="module")
def rows(spark):
    """Clusters, copies of one vector, other lengths, and vectors that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[i % 6] + rng.normal(size=12) * 0.7).tolist() for i in range(700)]
    vectors[100:220] = [vectors[100]] * 120
    vectors[30:40] = [v[:5] for v in vectors[30:40]]
    vectors[50], vectors[51], vectors[52], vectors[53], vectors[54] = None, [None] + vectors[51][1:], [float("nan")] * 12, [float("-inf")] * 12, []
    return spark.createDataFrame([(i, v, None if i % 41 == 5 else i % 3, "x") for i, v in enumerate(vectors)], SCHEMA)


def scores_of(rows, labelled):
    """Integer vectors by id, their labels, and all inner products among equal lengths."""
    kept = [r for r in whole_vectors(rows).collect() if not labelled or r["label"] is not None]
    vectors = {r["vec_id"]: np.array(r["embedding"], dtype=np.int64) for r in kept}
    product = lambda a: {b: int(vectors[a] @ v) for b, v in vectors.items() if b != a and len(v) == len(vectors[a])}
    return {a: product(a) for a in vectors if a % 10 == 0}, {r["vec_id"]: r["label"] for r in kept}


def test_highest_products_match_brute_force(rows):
    whole = whole_vectors(rows)
    found = exact_search.highest_products(whole.filter("vec_id % 10 = 0"), whole).collect()
    scores, _ = scores_of(rows, False)
    expected = {(a, n, b, s) for a, by in scores.items() for n, (b, s) in enumerate(sorted(by.items(), key=lambda x: (-x[1], x[0]))[:5], 1)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_bounds_hold_at_every_level():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-300, 300, (50, 13)), rng.integers(-300, 300, (50, 13))
    for segments in (1, 3, 13, 40):
        bound = exact_search.segment_statistics(a, segments) @ exact_search.segment_statistics(b, segments).T
        assert (bound >= a @ b.T - 1e-6).all()


def test_hard_negatives_match_brute_force(rows):
    found = hard_negatives.mine_hard_negatives(rows, "vec_id % 10 = 0").collect()
    scores, labels = scores_of(rows, True)
    order = lambda items: sorted(items, key=lambda x: (-x[1], x[0]))
    expected = set()
    for a, by in scores.items():
        for p, ps in order((b, s) for b, s in by.items() if labels[b] == labels[a])[:5]:
            near = order((b, s) for b, s in by.items() if labels[b] != labels[a] and 30 * ps <= 100 * s <= 90 * ps)[:10]
            expected |= {(a, p, n, b, ps, s) for n, (b, s) in enumerate(near, 1)}
    assert len(found) == len(expected) > 1000 and {tuple(r) for r in found} == expected


def test_cells_come_by_falling_bound_and_hold_it():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-200, 200, (400, 8))
    books = {8: (hard_negatives.fit_codebook(vectors[:, :4].astype(float), 6), hard_negatives.fit_codebook(vectors[:, 4:].astype(float), 6))}
    index = hard_negatives.MultiIndex(np.arange(400), np.zeros(400), vectors, books)
    bounds = list(index.cells_by_bound(vectors[0]))
    assert sum(high - low for _, (low, high) in bounds) == 400 and all(a[0] >= b[0] for a, b in zip(bounds, bounds[1:]))
    assert all((index.vectors[low:high] @ vectors[0]).max() <= bound for bound, (low, high) in bounds)


def test_empty_tables(spark, rows):
    none = whole_vectors(rows.limit(0))
    assert exact_search.highest_products(none, none).count() == 0
    assert hard_negatives.mine_hard_negatives(rows.limit(0), "true").count() == 0


@pytest.mark.parametrize("size", [200, 2**20, 2**28])
def test_anchors_searched_together_match_brute_force(size):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-size, size, (900, 8))
    vectors[200:300] = vectors[200]
    books = {8: (hard_negatives.fit_codebook(vectors[:, :4].astype(float), 6), hard_negatives.fit_codebook(vectors[:, 4:].astype(float), 6))}
    index = hard_negatives.MultiIndex(np.arange(900), np.arange(900) % 3, vectors, books)
    anchors, own = vectors[::3], np.arange(300) % 3
    top = (anchors**2).sum(axis=1)
    low, high = np.stack([top // 9, top // 4], axis=1), np.stack([top // 2, top], axis=1)
    found = index.best_in_windows(anchors, own, index.labels, low, high, 4)
    expected = set()
    for a, scores in enumerate(anchors @ vectors.T):
        for w in range(2):
            inside = [(-s, b) for b, s in enumerate(scores.tolist()) if low[a, w] <= s <= high[a, w] and b % 3 != own[a]]
            expected |= {(a, w, b, -s) for s, b in sorted(inside)[:4]}
    anchor, window, row, score = (part.tolist() for part in found)
    assert len(anchor) == len(expected) and set(zip(anchor, window, index.ids[row].tolist(), score)) == expected
