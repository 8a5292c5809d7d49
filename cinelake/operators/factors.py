"""A low-rank rating model: offsets and factors of users and items.

The prediction for a user and an item is the mean rating, plus an offset of each, plus the
product of their factors, which alternating least squares fits to what the offsets leave.  All
parts are put into one vector for each side, so a prediction is the mean plus one inner
product, and the best items of all users come from a blocked matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.order import DEFAULT_SEED
from cinelake.functions.vectors import dot
from cinelake.operators.common import materialise, numbered
from cinelake.operators.embeddings import top_k_products


@dataclass
class RatingModel:
    """``users`` has ``user_id`` and ``taste``, ``items`` has ``item`` and ``traits``."""

    mean: float
    users: DataFrame
    items: DataFrame
    stranger: list[float]
    unrated: list[float]


def _offsets(rows: DataFrame, key: str, left: str, shrink: float) -> DataFrame:
    """Mean of ``left`` per key, drawn towards zero where there are few rows."""
    return rows.groupBy(key).agg((F.sum(left) / (F.count(F.lit(1)) + shrink)).alias("offset"), F.avg(left).alias("average"))


def fit_rating_model(train: DataFrame, rank: int = 8, penalty: float = 0.2, rounds: int = 10, shrink: float = 3.0, seed: int = DEFAULT_SEED) -> RatingModel | None:
    """Fit a model on ``user_id``, ``item``, ``rating``; None without rows."""
    mean = train.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None
    rows = train.select("user_id", "item", (F.col("rating") - mean).alias("left"))
    items = numbered(_offsets(rows, "item", "left", shrink), "item", "item_no")
    rows = rows.join(items.select("item", "item_no", F.col("offset").alias("known")), "item").withColumn("left", F.col("left") - F.col("known"))
    users = numbered(_offsets(rows, "user_id", "left", shrink), "user_id", "user_no")
    rows = rows.join(users.select("user_id", "user_no", F.col("offset").alias("own")), "user_id")
    rows = materialise(rows.select(F.col("user_no").cast("int"), F.col("item_no").cast("int"), (F.col("left") - F.col("own")).cast("float").alias("left")))
    fitted = ALS(rank=rank, regParam=penalty, maxIter=rounds, userCol="user_no", itemCol="item_no", ratingCol="left", seed=seed).fit(rows)
    factors = lambda of, number: of.select(F.col("id").cast("bigint").alias(number), F.col("features").cast("array<double>").alias("factors"))
    one, none = F.lit(1.0), F.lit(0.0)
    # the last place serves users without ratings: for them an item is worth its own mean
    taste = F.concat("factors", F.array("offset", one, none)).alias("taste")
    traits = F.concat("factors", F.array(one, F.col("offset"), F.col("average"))).alias("traits")
    return RatingModel(
        mean,
        materialise(users.join(factors(fitted.userFactors, "user_no"), "user_no").select("user_id", taste)),
        materialise(items.join(factors(fitted.itemFactors, "item_no"), "item_no").select("item", traits)),
        [0.0] * (rank + 2) + [1.0],
        [0.0] * (rank + 3),
    )


def _known(rows: DataFrame, known: DataFrame, key: str, vector: str, default: list[float]) -> DataFrame:
    return rows.join(known, key, "left").withColumn(vector, F.coalesce(vector, F.array(*map(F.lit, default))))


def predict(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows with ``user_id`` and ``item``.

    A user without training rows gets the item's mean rating, an item without any the mean of
    all ratings.
    """
    rows = _known(_known(pairs, model.items, "item", "traits", model.unrated), model.users, "user_id", "taste", model.stranger)
    return rows.withColumn("predicted", F.lit(model.mean) + dot(F.col("taste"), F.col("traits"))).drop("taste", "traits")


def recommend(model: RatingModel, rated: DataFrame, k: int) -> DataFrame:
    """For every user in ``rated`` the ``k`` items of highest prediction that they have not rated.

    Candidates are all items in ``rated``.  Returns ``user_id``, ``rank``, ``item``, ``predicted``.
    """
    users = _known(rated.select("user_id").distinct(), model.users, "user_id", "taste", model.stranger).withColumn("key", F.col("user_id").cast("string"))
    items = _known(rated.select("item").distinct(), model.items, "item", "traits", model.unrated)
    seen = rated.select(F.col("user_id").cast("string").alias("key"), "item")
    best = top_k_products(users, items, seen, k, key="key", item="item", profile_col="taste", vector="traits")
    return best.select(F.col("key").cast(rated.schema["user_id"].dataType).alias("user_id"), "rank", "item", (F.lit(model.mean) + F.col("score")).alias("predicted"))


def holdout_error(train: DataFrame, test: DataFrame, model: RatingModel | None) -> DataFrame:
    """``train_rows``, ``test_rows``, ``rmse`` of the model and ``baseline_rmse`` of the items' means, over all test rows."""
    mean = train.agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("train_rows")).first()
    averages = train.groupBy("item").agg(F.avg("rating").alias("baseline"))
    rows = test.join(averages, "item", "left").withColumn("baseline", F.coalesce("baseline", F.lit(mean["mean"]).cast("double")))
    rows = predict(model, rows) if model else rows.withColumn("predicted", F.col("baseline"))
    error = lambda of: F.sqrt(F.avg((F.col("rating") - F.col(of)) ** 2))
    return rows.agg(
        F.lit(mean["train_rows"]).cast("bigint").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"), error("predicted").alias("rmse"), error("baseline").alias("baseline_rmse")
    )
