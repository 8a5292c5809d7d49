"""Per-film review statistics kept current while review rows arrive as a stream.

The source is a folder that receives Parquet files of review rows.  Cleaning is a
stateless filter; the per-film count, top-critic count and mean grade live in Structured
Streaming's state store, keyed by film link, so the result depends only on the rows
seen, never on their arrival order, their ``review_date`` or batch boundaries.  Progress
and state are checkpointed in ``checkpoint_dir``: a restarted query resumes from the
last committed batch without losing or double-counting rows.  Each batch overwrites the
result table with the complete current aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.cleaning import clean_reviews
from cinelake.sources.tables import REVIEWS


def review_rollup(reviews: DataFrame) -> DataFrame:
    """The aggregate itself; works on a batch or a streaming DataFrame."""
    return clean_reviews(reviews).groupBy("movie_link").agg(
        F.count(F.lit(1)).cast("bigint").alias("review_count"),
        F.count_if(F.col("top_critic")).cast("bigint").alias("top_critic_count"),
        F.avg("review_score_numeric").alias("avg_score"),
    )


def run_review_rollup(spark: SparkSession, source_dir: str, checkpoint_dir: str, result_path: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Process every file present in ``source_dir`` (resuming from the checkpoint) and
    return the result table."""
    stream = spark.readStream.schema(REVIEWS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (
        review_rollup(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(result_path)
