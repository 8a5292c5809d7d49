"""Per-film roll-ups of the cleaned sources.

Lists keep one element per source row in file order (``line_no``), nulls included, and
stay aligned with each other.  ``collect_list`` drops bare nulls, so each roll-up collects
one struct per row and sorts the structs by line number; fields are projected afterwards.
A very popular film holds a large share of all rows.  So rows are gathered and sorted within
spans of line numbers first, by many tasks, and a film's lists are put together from the packed
lists of its spans.  The film still has all its rows in one list: the list columns are what
the export asks for, and callers that do not need them use ``with_lists=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.titles import title_key_plain

#: Line numbers in a span.
SPAN = 100_000

#: The list columns of each roll-up by its count: a film has lists exactly where it has the count.
LISTS = {
    "rt_review_count": ("rt_critics_list", "rt_publishers_list", "rt_reviews_list", "rt_review_scores_list"),
    "lm_rating_count": ("lm_ratings_list", "lm_user_ids_list"),
    "af_actor_count": ("af_actors_list", "af_actor_ids_list"),
}


def _roll_up(rows: DataFrame, key: F.Column, order: str, totals: dict[str, F.Column], first: list[str], lists: dict[str, str]) -> DataFrame:
    """Per ``key``: sums of the aggregates ``totals``, the columns ``first`` of the first row, and ``lists`` in order."""
    line = F.col(order)
    parts = [total.alias(name) for name, total in totals.items()]
    whole = [F.sum(name).alias(name) for name in totals]
    if first:
        parts += [F.min_by(F.struct(*first), line).alias("_first"), F.min(line).alias("_line")]
        whole.append(F.min_by("_first", "_line").alias("_first"))
    if not lists:
        return rows.groupBy(key.alias("_key")).agg(*parts).groupBy("_key").agg(*whole)
    fields = [F.col(column).alias(name) for name, column in lists.items()]
    parts.append(F.array_sort(F.collect_list(F.struct(line.alias("_ord"), *fields))).alias("_rows"))
    spans = rows.groupBy(key.alias("_key"), F.floor(line / SPAN).alias("_span")).agg(*parts)
    spans = spans.withColumn("_rows", F.struct("_span", *[F.col(f"_rows.{name}").alias(name) for name in lists]))
    rolled = spans.groupBy("_key").agg(*whole, F.array_sort(F.collect_list("_rows")).alias("_rows"))
    return rolled.withColumns({name: F.flatten(f"_rows.{name}") for name in lists}).drop("_rows")


def reviews_per_movie(clean_reviews: DataFrame, with_lists: bool = True, order: str = "line_no") -> DataFrame:
    """One row per film link: aligned review lists, mean grade, top-critic and review counts."""
    totals = {
        "_sum": F.sum("review_score_numeric"), "_graded": F.count("review_score_numeric"),
        "rt_top_critic_count": F.count_if(F.col("top_critic")), "rt_review_count": F.count(F.lit(1)),
    }
    lists = dict(zip(LISTS["rt_review_count"], ("critic_name", "publisher_name", "review_content", "review_score_numeric"))) if with_lists else {}
    out = _roll_up(clean_reviews, F.col("movie_link"), order, totals, [], lists)
    mean = F.try_divide("_sum", "_graded").alias("rt_avg_review_score")
    return out.select(F.col("_key").alias("movie_link"), *lists, mean, "rt_top_critic_count", "rt_review_count")


def ratings_per_movie(clean_ratings: DataFrame, with_lists: bool = True, order: str = "line_no") -> DataFrame:
    """One row per catalog title key: first name, genre and year, mean, aligned lists, count."""
    totals = {"_sum": F.sum("rating"), "_rated": F.count("rating"), "lm_rating_count": F.count(F.lit(1))}
    lists = dict(zip(LISTS["lm_rating_count"], ("rating", "user_id"))) if with_lists else {}
    out = _roll_up(clean_ratings, F.col("movie_name_normalized"), order, totals, ["movie_name", "genre", "release_year"], lists)
    return out.select(
        F.col("_key").alias("title_normalized"),
        F.col("_first.movie_name").alias("lm_movie_name_original"),
        F.col("_first.genre").alias("lm_genre"),
        F.col("_first.release_year").alias("lm_release_year"),
        F.try_divide("_sum", "_rated").alias("lm_avg_rating"),
        *lists,
        "lm_rating_count",
    )


def cast_per_movie(clean_credits: DataFrame, with_lists: bool = True, order: str = "line_no") -> DataFrame:
    """One row per plain title key of the film: first credit's film fields, aligned actor lists, count."""
    lists = dict(zip(LISTS["af_actor_count"], ("actor", "actor_id"))) if with_lists else {}
    first = ["film", "year", "rating", "votes", "film_id"]
    out = _roll_up(clean_credits, title_key_plain(F.col("film")), order, {"af_actor_count": F.count(F.lit(1))}, first, lists)
    return out.select(
        F.col("_key").alias("title_normalized"),
        F.col("_first.film").alias("af_film_original"),
        *[F.col(f"_first.{name}").alias(f"af_{name}") for name in first[1:]],
        *lists,
        "af_actor_count",
    )


def lists_to_text(df: DataFrame, sep: str = "|", null_text: str = "None") -> DataFrame:
    """Every array column becomes its elements joined by ``sep``; a null element is ``null_text``.

    Numbers are rendered in shortest round-trip form, which is what casting a double to
    text gives in Spark.  A value holding ``sep`` is not escaped.
    """
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(field.name).cast("array<string>"), sep, null_text).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
