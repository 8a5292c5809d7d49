"""A film's audience score predicted from everything but its ratings."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.common import materialise


def predict_scores(films: DataFrame, target: str, features: list[str], vector: str, out: str, penalty: float = 0.02) -> DataFrame:
    """Add ``out``, the ``target`` that a ridge regression predicts from ``features`` and ``vector``.

    ``films`` has the column ``part``; only its ``train`` rows are learned from.  A missing feature
    counts as its mean over those rows, and that it is missing counts too, so every film gets a
    score, unless ``train`` is empty: then all are null.
    """
    width = max(1, films.agg(F.max(F.size(vector))).first()[0] or 0)
    train = films.where("part = 'train'")
    if train.isEmpty():
        return films.withColumn(out, F.lit(None).cast("double"))
    means = train.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in features]).first()
    known = [F.coalesce(F.col(c).cast("double"), F.lit(means[c])) for c in features]
    missing = [F.col(c).isNull().cast("double") for c in [*features, vector]]
    inputs = F.concat(F.array(*known, *missing), F.coalesce(F.col(vector), F.array_repeat(F.lit(0.0), width)))
    featured = lambda df: df.withColumn("__features", array_to_vector(inputs))
    regression = LinearRegression(featuresCol="__features", labelCol=target, predictionCol="__score", regParam=penalty)
    model = regression.fit(materialise(featured(train).select("__features", target)))
    return model.transform(featured(films)).select(*films.columns, F.col("__score").alias(out))


def score_error(films: DataFrame, target: str, predicted: str) -> DataFrame:
    """Test films, the root mean square error over them, and that of predicting the mean training score."""
    mean = films.agg(F.avg(F.when(F.col("part") == "train", F.col(target)))).first()[0]
    error = lambda of: F.sqrt(F.avg((F.col(target) - of) ** 2))
    return films.where("part = 'test'").agg(F.count(F.lit(1)).alias("test_films"), error(F.col(predicted)).alias("rmse"), error(F.lit(mean).cast("double")).alias("mean_rmse"))
