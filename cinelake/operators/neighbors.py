"""Nearest neighbours of every vector by cosine, with an index of cells.

k-means centres, about as many as the square root of the number of vectors, divide the
vectors into cells.  A vector is compared with the vectors of its nearest cells only, and
those scores are exact.  How many cells that takes is measured, not guessed: for a sample of
vectors the true neighbours are found among all vectors, and every search then visits as many
cells as cover ``recall`` of them.  Vectors that find too few partners there are compared with
all others.

Equal vectors are searched once, whatever their number, and large cells are dealt into blocks,
so no task holds more than a bounded number of vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.vectors import norm
from cinelake.operators.common import discard, materialise

CANDIDATES = "query string, neighbor string, score double"


def distinct_directions(items: DataFrame, item: str, vector: str, names: int) -> tuple[DataFrame, DataFrame]:
    """``(members, vectors)``: each item with the name of its vector, and the vectors themselves.

    A vector is named after the smallest of its items and carries up to ``names`` of them in
    order.  Items whose vector is null, empty, all zero or not finite throughout are left out.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = items.where(F.col(vector).isNotNull() & finite).where(norm(F.col(vector)) > 0).select(F.col(item).alias("item"), F.col(vector).alias("vector"))
    rows = materialise(rows.withColumn("print", F.xxhash64("vector")))
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("print", "vector").orderBy("item"))).where(F.col("place") <= names)
    vectors = first.groupBy("print", "vector").agg(F.array_sort(F.collect_list("item")).alias("items")).withColumn("name", F.get("items", 0))
    vectors = materialise(vectors)
    return rows.join(vectors.select("print", "vector", "name"), ["print", "vector"]).select("item", "name"), vectors


def cell_centres(vectors: DataFrame, cells: int, seed: int = 42, rows_per_cell: int = 64) -> np.ndarray:
    """k-means centres of unit vectors, fitted on at most about ``rows_per_cell`` rows for each cell."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    share = min(1.0, cells * rows_per_cell / max(1, vectors.count()))
    sample = vectors.where(F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    padded = F.slice(F.concat(F.transform("vector", lambda x: x / norm(F.col("vector"))), F.array_repeat(F.lit(0.0), width)), 1, width)
    features = sample.select(array_to_vector(padded).alias("features"))
    if cells < 2 or features.limit(2).count() < 2:
        return np.zeros((1, width))
    return np.array(KMeans(k=cells, seed=seed, maxIter=10, initMode="random", featuresCol="features").fit(features).clusterCenters())


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.vstack(vectors.to_numpy())
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def with_cells(vectors: DataFrame, centres: np.ndarray, cells: int) -> DataFrame:
    """Add ``cells``, the numbers of the nearest ``cells`` centres, nearest first."""

    def assign(batches):
        for batch in batches:
            if len(batch):
                padded = np.zeros((len(batch), centres.shape[1]))
                for place, vector in enumerate(batch["vector"]):
                    padded[place, : len(vector)] = vector / np.linalg.norm(vector)
                distance = (centres**2).sum(axis=1) - 2 * padded @ centres.T
                yield batch.assign(cells=list(np.argsort(distance, axis=1, kind="stable")[:, :cells].astype(np.int32)))

    return vectors.mapInPandas(assign, f"{', '.join(f'{name} {kind}' for name, kind in vectors.dtypes)}, cells array<int>")


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query vector the ``k`` best items among ``rows``, ties by item."""
    found = []
    if len(queries) and len(rows):
        scores = np.clip(_unit(queries["vector"]) @ _unit(rows["vector"]).T, -1.0, 1.0)
        scores[queries["name"].to_numpy()[:, None] == rows["name"].to_numpy()[None, :]] = 1.0
        for query, score in zip(queries["name"], scores):
            near = np.nonzero(score >= np.partition(score, -k)[-k])[0] if len(score) > k else np.arange(len(score))
            ranked = sorted((-score[row], item) for row in near for item in rows["items"].iat[row])[:k]
            found += [(query, item, -negative) for negative, item in ranked]
    return pd.DataFrame(found, columns=["query", "neighbor", "score"])


def search_cells(queries: DataFrame, index: DataFrame, k: int, block: int = 4096) -> DataFrame:
    """The ``k`` best items of each query among the vectors of the cells it names.

    ``queries`` has ``name``, ``vector`` and ``cells``; ``index`` has ``name``, ``vector``, ``items``
    and ``cell``.  Only vectors of equal length compare.  Within a cell, queries and rows meet
    in blocks of about ``block`` vectors each.
    """
    asked = queries.select("name", "vector", F.size("vector").alias("width"), F.explode("cells").alias("cell"))
    rows = index.select("name", "vector", "items", F.size("vector").alias("width"), "cell")
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))
    sizes = materialise(blocks(asked, "query_blocks").join(blocks(rows, "row_blocks"), "cell"))
    dealt = lambda count: F.pmod(F.xxhash64("name"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = asked.join(sizes, "cell").withColumn("a", dealt("query_blocks")).withColumn("b", every("row_blocks"))
    right = rows.join(sizes, "cell").withColumn("b", dealt("row_blocks")).withColumn("a", every("query_blocks"))
    key = ["cell", "width", "a", "b"]
    found = left.select(*key, "name", "vector").groupBy(*key).cogroup(right.select(*key, "name", "vector", "items").groupBy(*key))
    best = found.applyInPandas(lambda q, r: _best(q, r, k), CANDIDATES)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "neighbor"))
    return best.withColumn("place", place).where(F.col("place") <= k)


def cells_to_visit(vectors: DataFrame, index: DataFrame, centres: np.ndarray, k: int, recall: float, sample: int = 256, seed: int = 7) -> int:
    """Nearest cells that hold ``recall`` of the true neighbours of a sample of vectors."""
    chosen = materialise(with_cells(vectors.orderBy(F.xxhash64("name", F.lit(seed)), "name").limit(sample), centres, len(centres)))
    true = search_cells(chosen, index, k).join(index.select(F.explode("items").alias("neighbor"), "cell"), "neighbor")
    places = true.join(chosen.select(F.col("name").alias("query"), "cells"), "query").select(F.array_position("cells", F.col("cell"))).collect()
    return int(np.quantile([row[0] for row in places], recall, method="higher")) if places else 1


def nearest_neighbors(items: DataFrame, k: int = 10, item: str = "movie_link", vector: str = "embedding", recall: float = 0.98, cells: int | None = None) -> DataFrame:
    """For every item its ``k`` nearest others by cosine: ``item``, ``rank``, ``neighbor``, ``score``.

    Scores are exact; about ``recall`` of the true neighbours are found, and where one is
    missed the next best stands in.  Every item has ``k`` neighbours, or all others of the same
    vector length if there are fewer.  Ties go by neighbour.
    """
    members, vectors = distinct_directions(items, item, vector, k + 1)
    total = vectors.count()
    centres = cell_centres(vectors, cells or min(1 << 15, math.isqrt(total)))
    index = materialise(with_cells(vectors, centres, 1).withColumn("cell", F.get("cells", 0)).drop("cells"))
    visits = cells_to_visit(vectors, index, centres, k + 1, recall)
    found = materialise(search_cells(with_cells(vectors, centres, visits), index, k + 1))

    full = vectors.groupBy(F.size("vector").alias("width")).agg(F.least(F.lit(k + 1), F.sum(F.size("items"))).alias("full"))
    counts = found.groupBy("query").agg(F.count(F.lit(1)).alias("found"))
    short = vectors.withColumn("width", F.size("vector")).join(F.broadcast(full), "width").join(counts, F.col("name") == F.col("query"), "left")
    short = materialise(short.where(F.coalesce("found", F.lit(0)) < F.col("full")).select("name", "vector"))
    again = search_cells(with_cells(short, centres, len(centres)), index, k + 1)
    lists = found.join(short.select(F.col("name").alias("query")), "query", "left_anti").unionByName(again)
    lists = lists.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "neighbor", "score"))).alias("list"))

    own = members.join(lists, members["name"] == lists["query"])
    others = F.slice(F.filter("list", lambda x: x["neighbor"] != F.col("item")), 1, k)
    ranked = own.select("item", F.posexplode(others).alias("place", "near"))
    out = materialise(ranked.select(F.col("item").alias(item), (F.col("place") + 1).cast("bigint").alias("rank"), "near.neighbor", "near.score"))
    discard(vectors, index, found, short)
    return out
