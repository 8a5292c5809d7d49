"""Integer vectors, and the pairing of queries with all rows block by block."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The rows with their vector as whole numbers, ``floor(scale * x)`` of each component.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.filter(F.col(vector).isNotNull() & finite).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def search_blocks(
    queries: DataFrame, rows: DataFrame, find: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
    key: tuple[str, ...] = (), vector: str = "embedding", id_col: str = "vec_id", block_queries: int = 8192, part_rows: int = 65536, least_parts: int = 16,
) -> DataFrame:
    """``find(queries, rows)`` for every block of queries and every part of the rows.

    Queries and rows meet where they agree in the columns ``key`` and in the length of their
    vectors.  Both are dealt out evenly by id, so a task holds a bounded number of either,
    however often a value of ``key`` or a vector occurs.
    """
    blocks, parts = -(-queries.count() // block_queries) or 1, max(least_parts, -(-rows.count() // part_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64(id_col), F.lit(n)).cast("int")
    left = queries.withColumns({"width": F.size(vector), "block": dealt(blocks)}).withColumn("part", every(parts))
    right = rows.withColumns({"width": F.size(vector), "part": dealt(parts)}).withColumn("block", every(blocks))
    at = [*key, "width", "block", "part"]
    empty = pd.DataFrame(columns=[field.split()[0] for field in schema.split(", ")])
    return left.groupBy(*at).cogroup(right.groupBy(*at)).applyInPandas(lambda q, r: find(q, r) if len(q) and len(r) else empty, schema)
