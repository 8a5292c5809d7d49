"""Validation and cleaning of the four catalog sources.

Every cleaner is a narrow transformation (filters and projections only), so it pipelines
into the scan: Catalyst pushes the null and range predicates into the Parquet reader.
Repeated rows are kept; de-duplication is a separate, explicit step where a job needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.grades import grade_value
from cinelake.functions.text import fill_blank, squeeze_space
from cinelake.functions.titles import MAX_YEAR, MIN_YEAR, title_key_catalog, title_year

MIN_RATING = 0.0
MAX_RATING = 10.0


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Complete ratings in 0..10 with the title's year and the catalog title key added."""
    return ratings.where(
        F.col("user_id").isNotNull()
        & F.col("movie_name").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("genre").isNotNull()
        & F.col("rating").between(MIN_RATING, MAX_RATING)
    ).withColumns({
        "release_year": title_year(F.col("movie_name")),
        "movie_name_normalized": title_key_catalog(F.col("movie_name")),
    })


def clean_reviews(reviews: DataFrame, grades: dict[str, float] | None = None) -> DataFrame:
    """Complete reviews whose score is a letter grade, with the grade's value added."""
    return reviews.where(
        F.col("movie_link").isNotNull()
        & F.col("critic_name").isNotNull()
        & F.col("review_type").isNotNull()
        & F.col("review_content").isNotNull()
    ).withColumn("review_score_numeric", grade_value(F.col("review_score"), grades)).where(
        F.col("review_score_numeric").isNotNull()
    )


def valid_year_text(year: F.Column) -> F.Column:
    """The text itself when it is exactly four ASCII digits in 1900..2030, else null."""
    return F.when(year.rlike(r"^[0-9]{4}\z") & year.try_cast("bigint").between(MIN_YEAR, MAX_YEAR), year)


def clean_details(details: DataFrame) -> DataFrame:
    """Successful scrapes with link and title; year validated, synopsis white space squeezed."""
    return (
        details.where(
            (F.col("scrape_status") == "success") & F.col("movie_link").isNotNull() & F.col("title").isNotNull()
        )
        .withColumns({
            "release_year": valid_year_text(F.col("release_year")),
            "description": squeeze_space(F.col("description")),
        })
        .drop("scrape_status")
    )


def clean_credits(credits: DataFrame) -> DataFrame:
    """Credits with actor, film, year, rating and votes present and in range; IDs may be null."""
    return credits.where(
        F.col("actor").isNotNull()
        & F.col("film").isNotNull()
        & F.col("year").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("votes").isNotNull()
        & F.col("rating").between(MIN_RATING, MAX_RATING)
        & F.col("year").between(MIN_YEAR, MAX_YEAR)
        & (F.col("votes") >= 0)
    )


def fill_blank_text(df: DataFrame, column: str = "description") -> DataFrame:
    """Replace a null or white-space-only text column with a fixed placeholder."""
    return df.withColumn(column, fill_blank(F.col(column)))


def rating_threshold(ratings: DataFrame, min_rating: float = 3.0, column: str = "rating") -> DataFrame:
    """Rows at or above the minimum rating."""
    return ratings.where(F.col(column) >= F.lit(float(min_rating)))


def threshold_report(ratings: DataFrame, min_rating: float = 3.0, column: str = "rating") -> DataFrame:
    """One row: rows before, rows kept and the percentage removed, from a single pass."""
    kept = F.count_if(F.col(column) >= F.lit(float(min_rating)))
    return ratings.agg(F.count(F.lit(1)).alias("rows_before"), kept.alias("rows_kept")).select(
        "rows_before",
        "rows_kept",
        F.try_divide(100.0 * (F.col("rows_before") - F.col("rows_kept")), F.col("rows_before")).alias("pct_removed"),
    )


def dedupe_ratings(
    clean: DataFrame,
    min_rating: float = 0.0,
    user: str = "user_id",
    item: str = "movie_name_normalized",
    rating: str = "rating",
) -> DataFrame:
    """Mean rating per (user, item) after the threshold; output columns user_id, item, rating."""
    return (
        rating_threshold(clean, min_rating, rating)
        .groupBy(F.col(user).alias("user_id"), F.col(item).alias("item"))
        .agg(F.avg(rating).alias("rating"))
    )
