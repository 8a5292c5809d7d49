"""Catalog preparation jobs over a folder of source tables.

The merge job is one lazy plan: scan -> clean -> roll up per key -> full outer join ->
Parquet.  Roll-ups with lists are gathered by spans of lines, then by key; the join then
re-uses nothing but the three keyed sides.  The reports over the merged table are single aggregate
passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.titles import title_display as display_expr
from cinelake.functions.titles import title_key_catalog as catalog_key_expr
from cinelake.functions.titles import title_key_plain as plain_key_expr
from cinelake.functions.titles import title_year as title_year_expr
from cinelake.operators import audience
from cinelake.operators import catalog as cat
from cinelake.operators import cleaning, rejects, rollups, sentiment, title_match
from cinelake.operators.profiling import profile_table
from cinelake.plans.common import LONG_ROWS, cut_lineage, load, output_dir, write_parquet
from cinelake.sources.files import write_csv

PACKAGE = __name__.rsplit(".", 1)[0]


# ---- cleaning -------------------------------------------------------------------------

def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Complete ratings in range, with release year and catalog title key."""
    return cleaning.clean_ratings(load(spark, root, "ratings"))


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Complete reviews with a letter grade and its 0..5 value."""
    return cleaning.clean_reviews(load(spark, root, "reviews")).select(
        "line_no", "movie_link", "critic_name", "top_critic", "publisher_name", "review_type",
        "review_score", "review_date", "review_content", "review_score_numeric",
    )


def clean_details(spark: SparkSession, root: str) -> DataFrame:
    """Successful scrapes with validated year text and squeezed synopsis."""
    return cleaning.clean_details(load(spark, root, "movie_details"))


def clean_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits with every required field present and in range."""
    return cleaning.clean_credits(load(spark, root, "credits")).select(
        "line_no", "actor", "actor_id", "film", "year", "votes", "rating", "film_id"
    )


def fill_blank_text(spark: SparkSession, root: str) -> DataFrame:
    """Synopses ready for encoding: blank or missing text replaced by a placeholder."""
    details = load(spark, root, "movie_details").select("movie_link", "scrape_status", "description")
    return cleaning.fill_blank_text(details, "description")


def rating_threshold(spark: SparkSession, root: str, min_rating: float = 3.0) -> DataFrame:
    """Rows before and after the rating threshold and the share removed."""
    return cleaning.threshold_report(clean_ratings(spark, root), min_rating)


def dedupe_ratings(spark: SparkSession, root: str, min_rating: float = 0.0) -> DataFrame:
    """One mean rating per (user, catalog title key)."""
    return cleaning.dedupe_ratings(clean_ratings(spark, root), min_rating)


# ---- titles ---------------------------------------------------------------------------

def title_year(spark: SparkSession, root: str) -> DataFrame:
    """Year at the end of each rating row's title, raw and range-checked."""
    name = F.col("movie_name")
    return load(spark, root, "ratings").select(
        "line_no", "movie_name", title_year_expr(name).alias("year"), title_year_expr(name, checked=True).alias("year_checked")
    )


def title_key_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog join key of every distinct rating title."""
    names = load(spark, root, "ratings").select("movie_name").where(F.col("movie_name").isNotNull()).distinct()
    return names.select("movie_name", catalog_key_expr(F.col("movie_name")).alias("title_key"))


def title_key_plain(spark: SparkSession, root: str) -> DataFrame:
    """Plain join key of every distinct credits film and details title."""
    films = load(spark, root, "credits").select(F.col("film").alias("title"))
    titles = load(spark, root, "movie_details").select("title")
    distinct = films.union(titles).where(F.col("title").isNotNull()).distinct()
    return distinct.select("title", plain_key_expr(F.col("title")).alias("title_key"))


def title_display(spark: SparkSession, root: str) -> DataFrame:
    """Display form of every distinct rating title."""
    names = load(spark, root, "ratings").select("movie_name").where(F.col("movie_name").isNotNull()).distinct()
    return names.select("movie_name", display_expr(F.col("movie_name")).alias("display_title"))


# ---- roll-ups ---------------------------------------------------------------------------

def reviews_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return rollups.reviews_per_movie(cleaning.clean_reviews(load(spark, root, "reviews")))


def ratings_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return rollups.ratings_per_movie(clean_ratings(spark, root)).select(
        "title_normalized", "lm_movie_name_original", "lm_genre", "lm_release_year", "lm_avg_rating",
        "lm_ratings_list", "lm_user_ids_list", "lm_rating_count",
    )


def cast_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return rollups.cast_per_movie(cleaning.clean_credits(load(spark, root, "credits")))


def lists_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Review roll-up with its list columns rendered as pipe-joined text."""
    text = rollups.lists_to_text(reviews_per_movie(spark, root))
    return text.select("movie_link", "rt_critics_list", "rt_publishers_list", "rt_review_scores_list", "rt_review_count")


def details_with_reviews(spark: SparkSession, root: str) -> DataFrame:
    details = cleaning.clean_details(load(spark, root, "movie_details"))
    reviews = rollups.reviews_per_movie(cleaning.clean_reviews(load(spark, root, "reviews")), with_lists=False)
    return cat.details_with_reviews(details, reviews).select(
        "movie_link", "title", "title_normalized", "rt_release_year", "rt_review_count", "rt_avg_review_score",
        "rt_top_critic_count",
    )


# ---- merged catalog -------------------------------------------------------------------

def merged_catalog(spark: SparkSession, root: str, with_lists: bool = True, details: DataFrame | None = None) -> DataFrame:
    """The full merged catalog (lazy): one row per details row times matching roll-ups.

    ``details`` stands in for the stored details table.
    """
    details = cleaning.clean_details(load(spark, root, "movie_details") if details is None else details)
    reviews = rollups.reviews_per_movie(cleaning.clean_reviews(load(spark, root, "reviews")), with_lists=with_lists)
    ratings = rollups.ratings_per_movie(clean_ratings(spark, root), with_lists=with_lists)
    cast = rollups.cast_per_movie(cleaning.clean_credits(load(spark, root, "credits")), with_lists=with_lists)
    return cat.merge_sources(cat.details_with_reviews(details, reviews), ratings, cast)


def _merged_columns(df: DataFrame) -> DataFrame:
    """The merged table without the source flags."""
    return df.drop("has_details", "has_ratings", "has_credits")


def build_merged_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean, roll up and merge the four sources and write every stage.

    Writes ``clean/{ratings,reviews,details,credits}``, ``merged`` (with list columns),
    ``merged_text`` (lists pipe-joined, for CSV consumers) and the ``coverage`` and
    ``overlap`` reports under ``out_dir``; returns the consolidated summary columns read
    back from the written merged table.
    """
    out = output_dir(spark, "merged_catalog", out_dir)
    clean = {
        "ratings": clean_ratings(spark, root),
        "reviews": cleaning.clean_reviews(load(spark, root, "reviews")),
        "details": cleaning.clean_details(load(spark, root, "movie_details")),
        "credits": cleaning.clean_credits(load(spark, root, "credits")),
    }
    written = {name: write_parquet(df, f"{out}/clean/{name}") for name, df in clean.items()}
    rolled = [rollups.reviews_per_movie(written["reviews"]), rollups.ratings_per_movie(written["ratings"]), rollups.cast_per_movie(written["credits"])]
    rolled = [cut_lineage(rows) for rows in rolled]
    merge = lambda reviews, ratings, cast: cat.merge_sources(cat.details_with_reviews(written["details"], reviews), ratings, cast)
    merged = write_parquet(merge(*rolled), f"{out}/merged", **LONG_ROWS)
    # lists become text once per film, before details rows repeat them
    write_csv(_merged_columns(merge(*map(rollups.lists_to_text, rolled))), f"{out}/merged_text")
    cat.source_coverage(merged).write.mode("overwrite").json(f"{out}/coverage")
    cat.source_overlap(merged).write.mode("overwrite").json(f"{out}/overlap")
    return merged.select(*cat.MERGED_SUMMARY_COLUMNS)


def cast_rows(spark: SparkSession, root: str) -> DataFrame:
    return cat.cast_rows(merged_catalog(spark, root, with_lists=False), cleaning.clean_credits(load(spark, root, "credits")))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    return cat.source_coverage(merged_catalog(spark, root, with_lists=False))


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    return cat.source_overlap(merged_catalog(spark, root, with_lists=False))


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Filled cells of every merged column; a list column is filled where its count is, so no list is built."""
    merged = merged_catalog(spark, root, with_lists=False)
    lists = {name: F.col(count) for count, names in rollups.LISTS.items() for name in names}
    return cat.column_completeness(merged.withColumns(lists))


def genre_counts(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    return cat.genre_tag_counts(merged_catalog(spark, root, with_lists=False), top_n)


def primary_genre_counts(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    return cat.genre_tag_counts(merged_catalog(spark, root, with_lists=False), top_n, primary_only=True)


# ---- critics and audiences --------------------------------------------------------------

def critics_vs_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per genre how far critics and audiences agree on films."""
    return audience.critics_vs_audience(merged_catalog(spark, root, with_lists=False))


def genre_score_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per genre how the critics' scores develop from year to year."""
    titles = cleaning.clean_details(load(spark, root, "movie_details")).select("movie_link", plain_key_expr(F.col("title")).alias("title_normalized")).distinct()
    genres = rollups.ratings_per_movie(clean_ratings(spark, root), with_lists=False).select("title_normalized", F.explode(audience.genre_tags(F.col("lm_genre"))).alias("genre"))
    return audience.genre_score_trends(cleaning.clean_reviews(load(spark, root, "reviews")), titles.join(genres, "title_normalized").select("movie_link", "genre"))


def review_sentiment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Learn from the texts of reviews whether they praise a film, score every review and report the hits on held-out ones."""
    out = output_dir(spark, "review_sentiment", out_dir)
    reviews = load(spark, root, "reviews").select("line_no", "review_type", "review_content")
    scored = sentiment.score_reviews(sentiment.review_parts(reviews)).drop("review_content")
    scored = write_parquet(scored, f"{out}/reviews")
    sentiment.sentiment_report(scored).write.mode("overwrite").json(f"{out}/report")
    return scored.select("line_no", "part", "sentiment", "predicted_type")


# ---- unmatched titles -------------------------------------------------------------------

def match_titles(spark: SparkSession, root: str) -> DataFrame:
    """Film pages for catalog titles whose key equals that of no page."""
    pages = cleaning.clean_details(load(spark, root, "movie_details")).select("movie_link", "title", F.col("release_year").cast("bigint").alias("release_year"))
    titles = clean_ratings(spark, root).select("movie_name", "movie_name_normalized", "release_year").distinct()
    known = pages.select(plain_key_expr(F.col("title")).alias("movie_name_normalized"))
    return title_match.match_titles(titles.join(known, "movie_name_normalized", "left_anti"), pages)


# ---- rejected rows ----------------------------------------------------------------------

def rejected_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows that cleaning drops, a table for each source, and count them by reason."""
    out = output_dir(spark, "rejected_rows", out_dir)
    counts = []
    for source in PROFILED_SOURCES:
        rows = load(spark, root, source)
        rejects.rejected_rows(rows, source).write.mode("overwrite").parquet(f"{out}/{source}")
        counts.append(rejects.reject_counts(rows, source))
    return reduce(DataFrame.unionByName, counts)


# ---- profiles -------------------------------------------------------------------------

PROFILED_SOURCES = ("ratings", "reviews", "movie_details", "credits")


def profile_sources(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table profile of every raw source, one row per (table, column)."""
    out = None
    for name in PROFILED_SOURCES:
        p = profile_table(load(spark, root, name), name)
        out = p if out is None else out.unionByName(p)
    return out
