"""Small shared building blocks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import ensure_checkpoint_dir

#: ``maxIter`` of an MLlib fit that its own tolerance ends.
UNTIL_SETTLED = 2**31 - 1


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast through an equi-join on a constant key, so the plan is a
    broadcast hash join of a single row rather than a cartesian product.
    """
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one").drop("__one")


def materialise(df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage of iterative jobs with a single computation of the plan (a
    reliable RDD checkpoint computes an unpersisted plan twice), and the written files
    survive the loss of any executor.  ``replaces`` names an earlier result of this function
    that nothing needs any more once the new table is written; its files are removed.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/cinelake-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out.scratch_path = path
    if replaces is not None:
        discard(replaces)
    return out


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``materialise`` wrote and that no later step reads."""
    for table in tables:
        path = table.__dict__.pop("scratch_path", None)
        if path:
            jvm = table.sparkSession._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


def numbered(df: DataFrame, order_col: str, index_col: str) -> DataFrame:
    """Dense 0-based index in ``order_col`` order: places within sorted ranges plus the sizes of the ranges before."""
    ranges = materialise(df.orderBy(order_col).withColumn("__place", F.monotonically_increasing_id()))
    ranges = ranges.withColumn("__range", F.shiftright("__place", 33))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    shift = ranges.groupBy("__range").count().select("__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    place = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("__before")
    return materialise(ranges.join(F.broadcast(shift), "__range").withColumn(index_col, place).drop("__place", "__range", "__before"))
