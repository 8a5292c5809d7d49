"""File sink jobs over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.order import DEFAULT_SEED, seeded_hash
from cinelake.plans.common import load, output_dir
from cinelake.sources.files import read_csv_text, write_csv

PACKAGE = __name__.rsplit(".", 1)[0]


def csv_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the details table as header CSV (overwrite, then two appended batches) and read it back."""
    path = f"{output_dir(spark, 'details_csv', out_dir)}/details"
    details = load(spark, root, "movie_details")
    half = F.substring(seeded_hash(DEFAULT_SEED, "movie_link", "scrape_status"), 1, 1) < "8"
    write_csv(details.limit(0), path, "overwrite")
    write_csv(details.where(half), path, "append")
    write_csv(details.where(~half), path, "append")
    return read_csv_text(spark, path).select("movie_link", "title", "description", "release_year", "scrape_status")
