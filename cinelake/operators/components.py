"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.common import materialise


def _growing(batches: Iterator[pa.RecordBatch], first: int = 10_000, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in ever larger batches, so that the nodes of a dense graph are looked up less and less often."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= first:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows, first = [], 0, min(2 * first, most)
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def spanning_edges(edges: DataFrame, most_nodes: int = 1_000_000) -> DataFrame:
    """Few of the edges ``(src, dst)`` that connect the same nodes as all of them.

    Each task keeps an edge only if it joins two nodes that its earlier edges leave apart, so a
    dense graph shrinks to about one edge per node and task.  A task forgets its nodes when
    it knows more than ``most_nodes``, which keeps more edges than needed but loses no connection.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def root(node):
            top = node
            while (above := parent.setdefault(top, top)) != top:
                top = above
            while parent[node] != top:
                parent[node], node = top, parent[node]
            return top

        for batch in _growing(batches):
            if len(parent) > most_nodes:
                parent.clear()
            ends = pa.concat_arrays([batch.column(0), batch.column(1)]).dictionary_encode()
            names = ends.dictionary.to_pylist()
            places = {}
            roots = np.array([places.setdefault(root(name), len(places)) for name in names], dtype=np.int64)
            src, dst = np.split(ends.indices.to_numpy(), 2)
            kept = []
            for row in np.flatnonzero(roots[src] != roots[dst]).tolist():
                a, b = root(names[src[row]]), root(names[dst[row]])
                if a != b:
                    parent[a] = b
                    kept.append(row)
            if kept:
                yield batch.take(pa.array(kept))

    links = edges.select("src", "dst").dropna().where(F.col("src") != F.col("dst"))
    return links.mapInArrow(keep, links.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"))
    return both.join(least, "src").filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("root").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("root"))
    moved = edges.join(least, "src").filter(F.col("dst") != F.col("root")).select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return moved.unionByName(least.select("src", F.col("root").alias("dst")))


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The smallest node that each linked node can reach.

    Returns (``node``, ``root``) for every node of an edge to another node.  Edges have no
    direction; loops, repeated edges and edges with a null end are left out.  Alternating
    large-star and small-star steps run until no edge changes, so paths of any length are
    followed, in a number of steps that grows with the logarithm of the number of nodes.  A
    hub's edges are joined to one aggregated row of the hub, never gathered.
    """
    a, b = F.col(src), F.col(dst)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct()
    state = materialise(links)
    before = None
    while True:
        large = materialise(_large_star(state).distinct(), replaces=state)
        state = materialise(_small_star(large).distinct(), replaces=large)
        now = state.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    return state.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(
        state.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
    )
