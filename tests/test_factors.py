"""The rating model on ratings with a known structure."""

import random

import pytest
from pyspark.sql import functions as F

from cinelake.operators import factors

SCHEMA = "user_id long, item string, rating double, part string"


@pytest.fixture(scope="module")
def ratings(spark):
    """Two kinds of users who like opposite halves of the films; every fifth rating is held out."""
    rng = random.Random(6)
    rows = []
    for user in range(120):
        for item in rng.sample(range(60), 30):
            liked = (user % 2) == (item % 2)
            rows.append((user, f"i{item:02}", 3.0 + (1.2 if liked else -1.2) + 0.3 * (user % 3 - 1) + rng.gauss(0, 0.2), "test" if len(rows) % 5 == 0 else "train"))
    return spark.createDataFrame(rows + [(500, "new", 4.0, "test"), (0, "only", 3.5, "train")], SCHEMA)


def test_factors_predict_what_means_cannot(ratings):
    train, test = ratings.where("part = 'train'"), ratings.where("part = 'test'")
    model = factors.fit_rating_model(train)
    row = factors.holdout_error(train, test, model).first()
    assert row["train_rows"] == train.count() and row["test_rows"] == test.count()
    assert row["rmse"] < 0.5 * row["baseline_rmse"]


def test_recommendations_are_the_best_predictions_of_unrated_items(ratings):
    model = factors.fit_rating_model(ratings.where("part = 'train'"))
    found = {}
    for r in factors.recommend(model, ratings, 10).collect():
        found.setdefault(r["user_id"], []).append((r["rank"], r["item"]))
    pairs = ratings.select("user_id").distinct().crossJoin(ratings.select("item").distinct()).join(ratings.select("user_id", "item"), ["user_id", "item"], "left_anti")
    expected = {}
    for r in factors.predict(model, pairs).collect():
        expected.setdefault(r["user_id"], []).append((-round(r["predicted"], 9), r["item"]))
    assert found.keys() == expected.keys()
    for user, items in found.items():
        assert [rank for rank, _ in sorted(items)] == list(range(1, 11))
        assert {item for _, item in items} == {item for _, item in sorted(expected[user])[:10]}


def test_unknown_users_and_items_get_means(ratings):
    train = ratings.where("part = 'train'")
    model = factors.fit_rating_model(train)
    pairs = ratings.sparkSession.createDataFrame([(999, "i05"), (3, "never"), (999, "never")], "user_id long, item string")
    found = {(r["user_id"], r["item"]): r["predicted"] for r in factors.predict(model, pairs).collect()}
    everything, own = train.agg(F.avg("rating")).first()[0], train.where("item = 'i05'").agg(F.avg("rating")).first()[0]
    assert found[999, "i05"] == pytest.approx(own) and found[999, "never"] == pytest.approx(everything)
    assert found[3, "never"] == pytest.approx(everything)
    assert factors.fit_rating_model(train.limit(0)) is None
