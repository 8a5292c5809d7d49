"""How critics and audiences rate the genres of films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def genre_tags(tags: Column) -> Column:
    """The distinct pipe-separated tags."""
    return F.array_distinct(F.split(tags, "[|]"))


def score_agreement(films: DataFrame, x: str, y: str) -> list[Column]:
    """Aggregates of two scores: ``films``, both means, their ``gap`` and ``correlation``.

    The correlation is null with fewer than two films or where either score never differs.
    """
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
    return [F.count(F.lit(1)).alias("films"), F.avg(x).alias("critic_mean"), F.avg(y).alias("audience_mean"), (F.avg(x) - F.avg(y)).alias("gap"), correlation.alias("correlation")]


def critics_vs_audience(merged: DataFrame) -> DataFrame:
    """Per genre, and for ``all`` films: mean critic and audience score, their gap and correlation.

    ``merged`` is the merged catalog.  Films without either score are left out, and rows with
    the same link and title key are one film.
    """
    scored = merged.where(F.col("rt_avg_review_score").isNotNull() & F.col("lm_avg_rating").isNotNull())
    films = scored.groupBy("movie_link", "title_normalized").agg(*[F.min(c).alias(c) for c in ("rt_avg_review_score", "lm_avg_rating", "lm_genre")])
    figures = score_agreement(films, "rt_avg_review_score", "lm_avg_rating")
    by_genre = films.withColumn("genre", F.explode(genre_tags(F.col("lm_genre")))).groupBy("genre").agg(*figures)
    return by_genre.unionByName(films.agg(*figures).select(F.lit("all").alias("genre"), "*"))


def genre_score_trends(reviews: DataFrame, film_tags: DataFrame) -> DataFrame:
    """Number and mean grade of reviews per genre and year, with the mean of the year before.

    ``reviews`` are cleaned reviews, ``film_tags`` has ``movie_link`` and ``genre``.  A review counts
    once under each genre of its film, or under ``Unknown``, and once under ``all``.  Reviews
    without a date are left out.  They are summed by film and year before they meet the tags.
    """
    dated = reviews.where(F.col("review_date").isNotNull()).groupBy("movie_link", F.year("review_date").cast("bigint").alias("year"))
    sums = dated.agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score_numeric").alias("total"))
    tagged = sums.join(film_tags.distinct(), "movie_link", "left").withColumn("genre", F.coalesce("genre", F.lit("Unknown")))
    rows = tagged.select("genre", "year", "reviews", "total").unionByName(sums.select(F.lit("all").alias("genre"), "year", "reviews", "total"))
    years = rows.groupBy("genre", "year").agg(F.sum("reviews").alias("reviews"), (F.sum("total") / F.sum("reviews")).alias("avg_score"))
    by_year = Window.partitionBy("genre").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("avg_score").over(by_year))
    return years.withColumn("previous_score", before)
