"""Shared plumbing for jobs: source loading, output folders and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.common import materialise
from cinelake.session import ensure_checkpoint_dir
from cinelake.sources.tables import read_table


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Folder for a job's written tables.

    An explicit ``out_dir`` wins.  Otherwise a new folder named after the job is created
    under the session's shared checkpoint folder, so executors on every node can reach it.
    """
    if out_dir:
        return out_dir.rstrip("/")
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/cinelake-out/{name}-{uuid.uuid4().hex[:12]}"


#: Parquet options for rows with long lists: the writer looks at the size of its buffers after every row.
LONG_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> DataFrame:
    """Write a table and return a DataFrame reading it back (which also cuts the lineage)."""
    df.write.mode(mode).options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a table read many times into the shared checkpoint folder."""
    return materialise(df)
