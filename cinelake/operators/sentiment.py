"""Whether a review praises or pans a film, learned from its words."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.order import DEFAULT_SEED, seeded_hash
from cinelake.functions.text import has_visible_text
from cinelake.operators.common import materialise

PRAISE, PAN = "Fresh", "Rotten"


def review_parts(reviews: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reviews with a text, and their ``part``: ``unknown`` without a verdict, else ``test`` or ``train``.

    The text decides between the two, so copies of a review are never on both sides.
    """
    held_out = F.substring(seeded_hash(seed, "review_content"), 1, 1).isin("0", "1", "2")
    verdict = F.coalesce(F.col("review_type").isin(PRAISE, PAN), F.lit(False))
    part = F.when(~verdict, "unknown").when(held_out, "test").otherwise("train")
    return reviews.where(has_visible_text(F.col("review_content"))).withColumn("part", part)


def score_reviews(rows: DataFrame, slots: int = 1 << 18, penalties: tuple[float, ...] = (0.01, 0.1, 0.3)) -> DataFrame:
    """Add ``sentiment`` (0 pans, 1 praises) and ``predicted_type`` to what ``review_parts`` returns.

    A logistic regression on the counts of all words of a text; a fifth of the training rows
    chooses its penalty.  Where all training rows agree every review gets their verdict, and
    without any both columns are null.
    """
    train = rows.where("part = 'train'")
    verdicts = [r[0] for r in train.select("review_type").distinct().collect()]
    if len(verdicts) < 2:
        same = {PRAISE: 1.0, PAN: 0.0}.get(verdicts[0]) if verdicts else None
        scored = rows.withColumn("sentiment", F.lit(same).cast("double"))
    else:
        words = F.split(F.lower("review_content"), r"[^\p{L}\p{N}]+").alias("words")
        counter = HashingTF(numFeatures=slots, inputCol="words", outputCol="features")
        learned = counter.transform(train.select(words, (F.col("review_type") == PRAISE).cast("double").alias("label")))
        regression = LogisticRegression(maxIter=50)
        grid = ParamGridBuilder().addGrid(regression.regParam, list(penalties)).build()
        judge = MulticlassClassificationEvaluator(metricName="accuracy")
        model = TrainValidationSplit(estimator=regression, estimatorParamMaps=grid, evaluator=judge, trainRatio=0.8, seed=DEFAULT_SEED).fit(materialise(learned.select("features", "label")))
        scored = model.bestModel.transform(counter.transform(rows.select("*", words))).withColumn("sentiment", vector_to_array("probability")[1])
    predicted = F.when(F.col("sentiment") >= 0.5, PRAISE).when(F.col("sentiment") < 0.5, PAN)
    return scored.select(*rows.columns, "sentiment", predicted.alias("predicted_type"))


def sentiment_report(scored: DataFrame) -> DataFrame:
    """Number of test reviews, the share predicted right, and the share of the more frequent verdict."""
    test = scored.where("part = 'test'")
    praised = F.avg((F.col("review_type") == PRAISE).cast("double"))
    return test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg((F.col("review_type") == F.col("predicted_type")).cast("double")).alias("right"), F.greatest(praised, 1 - praised).alias("most_frequent"))
