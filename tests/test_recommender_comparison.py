"""Single-user recommendation and the comparison of recommenders against plain Python on small ratings."""

import hashlib
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from cinelake.plans.recommend import jobs


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    """Ratings of 60 users who mostly like films of their own half; made up for the test."""
    rng = np.random.default_rng(9)
    rows = []
    for user in range(60):
        for film in rng.permutation(40)[: 8 if user % 9 == 0 else 26]:
            liked = film % 2 == user % 2
            rows.append((user + 3, f"Film {film:02} (1990)", float(np.clip(round((4.2 if liked else 2.2) + rng.normal() * 0.8) , 1, 5)), "Drama", len(rows)))
    folder = tmp_path_factory.mktemp("ratings")
    pd.DataFrame(rows, columns=["user_id", "movie_name", "rating", "genre", "line_no"]).to_parquet(os.path.join(folder, "ratings.parquet"))
    return str(folder)


def similarities(ratings):
    """Cosine for both directions of pairs with at least two common users."""
    by_item = defaultdict(dict)
    for (user, item), rating in ratings.items():
        by_item[item][user] = rating
    norm = {item: math.sqrt(sum(r * r for r in users.values())) for item, users in by_item.items()}
    out = defaultdict(dict)
    for a in by_item:
        for b in by_item:
            common = by_item[a].keys() & by_item[b].keys()
            if a != b and len(common) >= 2:
                out[a][b] = sum(by_item[a][u] * by_item[b][u] for u in common) / norm[a] / norm[b]
    return out


def predicted(history, target, near):
    best = sorted((-near[target][i], i) for i in history if near[target].get(i, 0) > 0)[:20]
    return sum(-s * history[i] for s, i in best) / sum(-s for s, _ in best) if best else None


def ratings_of(spark, root):
    return {(r["user_id"], r["item"]): r["rating"] for r in jobs.deduped(spark, root).collect()}


@pytest.mark.parametrize("user", [None, 8, 999])
def test_one_user(spark, root, user, scratch_dir):
    ratings = ratings_of(spark, root)
    found = {r["item"]: (r["predicted_rating"], r["actual_rating"]) for r in jobs.recommend_for_user(spark, root, user, scratch_dir).collect()}
    user = min(u for u, _ in ratings) if user is None else user
    own = sorted((hashlib.md5(f"42:{user}:{i}".encode()).hexdigest(), i) for u, i in ratings if u == user)
    known = [i for _, i in own[: max(1, math.floor(0.8 * len(own)))]]
    near = similarities({key: r for key, r in ratings.items() if key[0] != user})
    history = {i: ratings[user, i] for i in known}
    expected = {i: predicted(history, i, near) for i in list(near) if i not in history}
    expected = {i: (p, ratings.get((user, i))) for i, p in expected.items() if p is not None}
    assert found.keys() == expected.keys() and (found or user == 999)
    for item, (rating, actual) in expected.items():
        assert found[item][0] == pytest.approx(rating) and found[item][1] == actual
    assert spark.read.parquet(f"{scratch_dir}/top").count() == min(10, len(found))


def test_three_recommenders(spark, root):
    split = {(r["user_id"], r["item"]): (r["rating"], r["part"]) for r in jobs.split_per_user(spark, root).collect()}
    train = {key: r for key, (r, part) in split.items() if part == "train"}
    test = {key: r for key, (r, part) in split.items() if part == "test"}
    users = {u for u, _ in test}
    near, popular = similarities(train), Counter(i for _, i in train)
    baskets = defaultdict(set)
    for (u, i), r in train.items():
        if r >= 3:
            baskets[u].add(i)
    least = math.floor(0.05 * len(baskets))
    single = Counter(i for b in baskets.values() for i in b)
    pairs = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a != b and min(single[a], single[b]) >= least)
    rules = {(a, b): n / single[a] * (n / single[a] / (single[b] / len(baskets))) for (a, b), n in pairs.items() if n >= least and n >= 0.25 * single[a]}

    def scores(method, user):
        mine = {i: r for (u, i), r in train.items() if u == user}
        if method == "popularity":
            return mine, dict(popular)
        if method == "similar_items":
            return mine, {i: predicted(mine, i, near) for i in list(near) if i not in mine}
        fired = defaultdict(list)
        for (a, b), score in rules.items():
            if a in baskets[user]:
                fired[b].append(score)
        return mine, {i: sum(s) / len(s) for i, s in fired.items()}

    found = {r["method"]: r.asDict() for r in jobs.recommender_comparison(spark, root).collect()}
    assert found.keys() == {"popularity", "rules", "similar_items"}
    for method, row in found.items():
        best = set()
        for user in users:
            mine, by_item = scores(method, user)
            ranked = sorted((-round(s, 9), i) for i, s in by_item.items() if i not in mine and s is not None)[:10]
            best |= {(user, i) for _, i in ranked}
        hits = sum(test.get(key, 0) >= 4 for key in best)
        assert (row["users"], row["recommendations"], row["hits"]) == (len(users), len(best), hits), method
        assert row["users_with_recommendations"] == len({u for u, _ in best}) and row["distinct_items"] == len({i for _, i in best})
        assert row["precision"] == pytest.approx(hits / len(best)) and row["recall"] == pytest.approx(hits / sum(r >= 4 for r in test.values()))
