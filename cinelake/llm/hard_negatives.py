"""Hard negatives for contrastive training, found with an inverted multi-index.

Both halves of the vector space have a codebook of their own, and a cell is a pair of
codewords.  No vector of a cell can have a higher inner product with an anchor than the sum of
two half scores: anchor half times codeword, plus the length of the anchor half times the
largest distance of a member from the codeword.  A heap over the two sorted lists of half
scores yields the cells by falling sum.  Anchors that lie near each other share that order and
are scored together, and each leaves out the cells whose own sum shows that they cannot change
its result.  So the results are exact whatever the codebooks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.vector_blocks import search_blocks, whole_vectors
from cinelake.operators.common import materialise

Codebooks = dict[int, tuple[np.ndarray, np.ndarray]]


def _nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(axis=1) - 2 * points @ words.T, axis=1) if points.shape[1] else np.zeros(len(points), int)


def fit_codebook(points: np.ndarray, words: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Codewords of half vectors by k-means."""
    points = np.unique(points, axis=0)
    book = points[np.random.default_rng(seed).permutation(len(points))[:words]]
    for _ in range(rounds):
        of = _nearest(points, book)
        sizes = np.bincount(of, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, of, points)
        book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
    return book


def fit_codebooks(rows: DataFrame, words: int = 16, most_rows: int = 20_000) -> Codebooks:
    """Two codebooks for each length of vectors, from a sample of about ``most_rows`` rows.

    Lengths that the sample misses have one codeword at zero: their search stays exact.
    """
    share = min(1.0, most_rows / max(1, rows.count()))
    sample = rows.filter(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000)).select("embedding").collect()
    by_width: dict[int, list] = {}
    for row in sample:
        by_width.setdefault(len(row[0]), []).append(row[0])
    books = {}
    for width, vectors in by_width.items():
        points = np.array(vectors, dtype=np.float64).reshape(len(vectors), width)
        books[width] = fit_codebook(points[:, : width // 2], words), fit_codebook(points[:, width // 2 :], words)
    return books


class MultiIndex:
    """Vectors of equal length by cells of two codewords."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: Codebooks) -> None:
        width = vectors.shape[1]
        self.half = width // 2
        self.books = books.get(width, (np.zeros((1, self.half)), np.zeros((1, width - self.half))))
        halves = vectors[:, : self.half].astype(np.float64), vectors[:, self.half :].astype(np.float64)
        codes = [_nearest(points, book) for points, book in zip(halves, self.books)]
        self.radius = [np.full(len(book), -np.inf) for book in self.books]
        for radius, points, code, book in zip(self.radius, halves, codes, self.books):
            np.maximum.at(radius, code, np.linalg.norm(points - book[code], axis=1))
        cell = codes[0] * len(self.books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        filled, starts = np.unique(cell[order], return_index=True)
        self.cells = {int(c): (int(low), int(high)) for c, low, high in zip(filled, starts, [*starts[1:], len(order)])}
        self.code = cell[order]

    def cells_by_bound(self, anchor: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """Filled cells by falling upper bound of the scores in them."""
        parts = anchor[: self.half].astype(np.float64), anchor[self.half :].astype(np.float64)
        scores, orders = [], []
        for part, book, radius in zip(parts, self.books, self.radius):
            used = np.nonzero(radius >= 0)[0]
            score = book[used] @ part + np.linalg.norm(part) * radius[used]
            order = np.argsort(-score, kind="stable")
            scores.append(score[order].tolist())
            orders.append(used[order].tolist())
        heap, seen = [(-scores[0][0] - scores[1][0], 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = self.cells.get(orders[0][i] * len(self.books[1]) + orders[1][j])
            if cell:
                yield -bound + 1e-6 + 1e-9 * abs(bound), cell
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(scores[0]) and b < len(scores[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-scores[0][a] - scores[1][b], a, b))

    def bounds(self, anchors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Upper bound of each anchor's scores in each cell."""
        parts = anchors[:, : self.half].astype(np.float64), anchors[:, self.half :].astype(np.float64)
        first, second = (part @ book.T + np.linalg.norm(part, axis=1)[:, None] * np.where(radius < 0, 0, radius) for part, book, radius in zip(parts, self.books, self.radius))
        bound = first[:, cells // len(self.books[1])] + second[:, cells % len(self.books[1])]
        return bound + 1e-6 + 1e-9 * np.abs(bound)

    def best_in_windows(
        self, anchors: np.ndarray, own: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, group: int = 256
    ) -> tuple[np.ndarray, ...]:
        """The ``k`` best rows in every window of scores of every anchor, ties to smaller ids.

        ``low`` and ``high`` have a row for each anchor and a column for each window.  Rows whose
        entry in ``values`` equals the anchor's in ``own`` are left out.  Returns places of
        anchors, windows and rows, and scores.  Anchors of the same cell are searched together, so
        that their scores are matrix products.
        """
        longest = max(1.0, np.linalg.norm(anchors.astype(np.float64), axis=1).max()) * max(1.0, np.linalg.norm(self.vectors.astype(np.float64), axis=1).max())
        # sums of whole numbers are exact in floats below 2 ** 24 and 2 ** 53
        kind = np.float32 if longest < 2**23 else np.float64 if longest < 2**52 else np.int64
        vectors, wanted = self.vectors.astype(kind), anchors.astype(kind)
        halves = anchors[:, : self.half].astype(np.float64), anchors[:, self.half :].astype(np.float64)
        near = np.lexsort([_nearest(points, book) for points, book in zip(halves, self.books)])
        found = []
        for start in range(0, len(near), group):
            some = near[start : start + group]
            places, *rest = self._search(anchors[some], wanted[some], vectors, own[some], values, low[some], high[some], k)
            found.append((some[places], *rest))
        return tuple(map(np.concatenate, zip(*found)))

    def _search(self, anchors, wanted, vectors, own, values, low, high, k: int, most: int = 4096) -> tuple[np.ndarray, ...]:
        """One group of anchors against the cells by falling bound of their mean.

        An anchor meets a batch of rows only while the bound of the cells to come reaches a window's
        k-th score, or its lower end if it has fewer rows.
        """
        ranges = [cell for _, cell in self.cells_by_bound(anchors.mean(axis=0))]
        bound = self.bounds(anchors, np.array([self.code[at] for at, _ in ranges]))
        windows = low.shape[1]
        least, highest = low.copy(), high.max(axis=1)
        rows = np.concatenate([np.arange(at, end) for at, end in ranges])
        cell = np.repeat(np.arange(len(ranges)), [end - at for at, end in ranges])
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        start, size = 0, 128
        while start < len(rows):
            batch, cells = rows[start : start + size], cell[start : start + size]
            start, size = start + size, min(2 * size, most)
            lowest = least.min(axis=1)
            active = np.flatnonzero(bound[:, cells[0] : cells[-1] + 1].max(axis=1) >= lowest)
            if not len(active):
                continue
            scores = wanted[active] @ vectors[batch].T
            who, which = np.nonzero((scores >= lowest[active, None]) & (scores <= highest[active, None]))
            score, who, which = scores[who, which].astype(np.int64), active[who], batch[which]
            other = values[which] != own[who]
            score, who, which = score[other], who[other], which[other]
            at, window = np.nonzero((score[:, None] >= least[who]) & (score[:, None] <= high[who]))
            if not len(at):
                continue
            key, row, score = (np.concatenate(both) for both in zip(best, (who[at] * windows + window, which[at], score[at])))
            order = np.lexsort((self.ids[row], -score, key))
            key, row, score = key[order], row[order], score[order]
            opens = np.flatnonzero(np.diff(key, prepend=-1))
            place = np.arange(len(key)) - np.repeat(opens, np.diff(opens, append=len(key)))
            last = place == k - 1
            least.reshape(-1)[key[last]] = score[last]
            best = tuple(part[place < k] for part in (key, row, score))
        key, row, score = best
        return key // windows, key % windows, row, score


def _index(rows: pd.DataFrame, books: Codebooks) -> MultiIndex:
    return MultiIndex(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.vstack(rows["embedding"].to_numpy()), books)


def nearest_positives(anchors: DataFrame, rows: DataFrame, books: Codebooks, k: int) -> DataFrame:
    """The first ``k`` other rows of each anchor's label: ``anchor_id``, ``positive_id``, ``positive_score``."""

    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        index, ids = _index(rows, books), anchors["vec_id"].to_numpy()
        whole = np.iinfo(np.int64)
        low, high = np.full((len(ids), 1), whole.min), np.full((len(ids), 1), whole.max)
        anchor, _, row, score = index.best_in_windows(np.vstack(anchors["embedding"].to_numpy()), ids, index.ids, low, high, k)
        return pd.DataFrame({"anchor_id": ids[anchor], "positive_id": index.ids[row], "positive_score": score})

    found = search_blocks(anchors, rows, find, "anchor_id bigint, positive_id bigint, positive_score bigint", key=("label",), least_parts=4)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    return found.withColumn("place", place).filter(F.col("place") <= k).drop("place")


def mine_hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; the condition ``is_anchor`` chooses the
    anchors.  Scores are inner products of the vectors in whole 256ths.  An anchor's positives
    are its best other rows of the same label.  For each of them the result holds the best rows
    of other labels whose score lies between ``least_percent`` and ``most_percent`` of the
    positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.  Higher scores come first, then smaller ids.  Rows with a null label or a
    vector that is null or holds a null or non-finite component take no part; only vectors of
    equal length compare.
    """
    rows = materialise(whole_vectors(rows.filter("label is not null").select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")))
    books = fit_codebooks(rows)
    anchors = rows.filter(is_anchor)
    pairs = materialise(nearest_positives(anchors, rows, books, positives))
    listed = pairs.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    asked = materialise(anchors.join(listed, anchors["vec_id"] == listed["anchor_id"]).drop("anchor_id"))

    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        index = _index(rows, books)
        counts = anchors["positive_ids"].map(len).to_numpy()
        asked = np.arange(positives) < counts[:, None]
        ids, scores = np.zeros(asked.shape, np.int64), np.zeros(asked.shape, np.int64)
        ids[asked], scores[asked] = (np.concatenate(anchors[name].to_numpy()) for name in ("positive_ids", "positive_scores"))
        low = np.where(asked, -(-least_percent * scores // 100), np.iinfo(np.int64).max)
        high = np.where(asked, most_percent * scores // 100, np.iinfo(np.int64).min)
        anchor, window, row, score = index.best_in_windows(np.vstack(anchors["embedding"].to_numpy()), anchors["label"].to_numpy(), index.labels, low, high, negatives)
        found = anchors["vec_id"].to_numpy()[anchor], ids[anchor, window], index.ids[row], scores[anchor, window], score
        return pd.DataFrame(dict(zip(columns, found)))

    columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    found = search_blocks(asked, rows, find, ", ".join(f"{c} bigint" for c in columns))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
