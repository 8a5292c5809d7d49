"""Exact search for the vectors of highest inner product, by statistics of their segments.

A vector is cut into segments, and of each segment its mean and its deviation are known.  The
distance of two vectors is at least the distance of these figures, so their inner product is
at most

    sum over segments: length * (mean * mean' + deviation * deviation')

The bound grows sharper with more segments.  A query goes through the levels from coarse to
fine; at each level the best few rows by bound are scored exactly, and rows whose bound lies
below the k-th best score so far leave.  Only the survivors of the finest level are all scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.vector_blocks import search_blocks, whole_vectors
from cinelake.operators.common import materialise
from cinelake.sources.tables import read_table

#: Number of segments of each level.
LEVELS = (1, 4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, scaled so that the product of two rows is their bound."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    out = []
    for low, high in zip(edges, edges[1:]):
        part = vectors[:, low:high].astype(np.float64)
        out += [part.mean(axis=1) * np.sqrt(high - low), part.std(axis=1) * np.sqrt(high - low)]
    return np.stack(out, axis=1) if out else np.zeros((len(vectors), 1))


class SegmentIndex:
    """Rows of equal length, ready for exact searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, levels: tuple[int, ...] = LEVELS) -> None:
        self.ids, self.vectors = ids, vectors
        self.levels = [(n, segment_statistics(vectors, n)) for n in levels]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but the query's own, ties to smaller ids."""
        rows, least = np.nonzero(self.ids != query_id)[0], -np.inf
        for segments, statistics in self.levels:
            if len(rows) <= k:
                break
            bound = statistics[rows] @ segment_statistics(query[None], segments)[0]
            bound += 1e-6 + 1e-9 * np.abs(bound)
            likely = rows[np.argpartition(-bound, k - 1)[:k]]
            least = max(least, (self.vectors[likely] @ query).min())
            rows = rows[bound >= least]
        scores = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def highest_products(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` rows of highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``, an array of whole numbers.  Vectors of other
    lengths than the query's and the row with its own id are no candidates; of equal scores the
    smaller id comes first; a query with fewer candidates gets all of them.  Scores must fit
    64 bits.
    """

    def find(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        index = SegmentIndex(rows["vec_id"].to_numpy(), np.vstack(rows["embedding"].to_numpy()))
        found = [(q, *index.search(q, vector, k)) for q, vector in zip(queries["vec_id"], queries["embedding"])]
        ids, scores = np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])
        return pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]), "vec_id": ids, "score": scores})

    found = search_blocks(queries.select("vec_id", "embedding"), rows.select("vec_id", "embedding"), find, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    rows = materialise(whole_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding")))
    return highest_products(rows.filter("vec_id % 50 = 0"), rows)
