"""Declared schemas of the catalog sources and a reader for a folder of Parquet tables.

Each source is one Parquet table ``<root>/<name>.parquet``.  Reading through
``read_table`` keeps Catalyst's column pruning and filter push-down: callers select the
columns they need and the scan reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_name", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("genre", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

REVIEWS = T.StructType([
    T.StructField("movie_link", T.StringType()),
    T.StructField("critic_name", T.StringType()),
    T.StructField("top_critic", T.BooleanType()),
    T.StructField("publisher_name", T.StringType()),
    T.StructField("review_type", T.StringType()),
    T.StructField("review_score", T.StringType()),
    T.StructField("review_date", T.TimestampType()),
    T.StructField("review_content", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

MOVIE_DETAILS = T.StructType([
    T.StructField("movie_link", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("release_year", T.StringType()),
    T.StructField("scrape_status", T.StringType()),
])

DETAIL_RETRIES = T.StructType(MOVIE_DETAILS.fields + [T.StructField("attempt", T.LongType())])

MOVIE_PAGES = T.StructType([
    T.StructField("movie_link", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CREDITS = T.StructType([
    T.StructField("actor", T.StringType()),
    T.StructField("actor_id", T.StringType()),
    T.StructField("film", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("votes", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("film_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

MOVIE_VECTORS = T.StructType([
    T.StructField("movie_link", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "ratings": RATINGS,
    "reviews": REVIEWS,
    "movie_details": MOVIE_DETAILS,
    "detail_retries": DETAIL_RETRIES,
    "movie_pages": MOVIE_PAGES,
    "new_pages": MOVIE_PAGES,
    "credits": CREDITS,
    "movie_vectors": MOVIE_VECTORS,
}


def _conform(df: DataFrame, field: T.StructField):
    """Cast a column to its declared type; timestamps keep the zone semantics stored in the file."""
    col = df[field.name]
    actual = df.schema[field.name].dataType
    if isinstance(field.dataType, T.TimestampType) or actual == field.dataType:
        return col.alias(field.name)
    return col.cast(field.dataType).alias(field.name)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table; declared sources come back in their declared column order."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[_conform(df, f) for f in schema.fields])
    return df
