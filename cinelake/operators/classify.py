"""Labels learned from vectors and given to the rows that have none."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.order import DEFAULT_SEED, seeded_hash
from cinelake.operators.common import numbered, with_scalars
from cinelake.operators.embeddings import vector_mean, vector_sum


def split_labelled(rows: DataFrame, key: str, label: str, ratio: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``part``: ``train`` for the first share of the labelled rows in seeded order, then ``test``; ``unknown`` without a label."""
    labelled = numbered(rows.where(F.col(label).isNotNull()).withColumn("__order", seeded_hash(seed, key)), "__order", "__number")
    count = labelled.agg(F.count(F.lit(1)).alias("__count"))
    part = F.when(F.col("__number") < F.floor(F.col("__count") * ratio), "train").otherwise("test")
    known = with_scalars(labelled, count).withColumn("part", part).drop("__order", "__number", "__count")
    return known.unionByName(rows.where(F.col(label).isNull()).withColumn("part", F.lit("unknown")))


def _discriminant(train: DataFrame, label: str, vector: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Labels, and the weights and offset of each one's linear score.

    Spark sums up the labels' means and the spread around them; the Spark driver holds a row
    for each label and a square matrix as wide as the vectors.
    """
    groups = vector_mean(train, [label], vector, "mean").orderBy(label).collect()
    labels, means = [g[label] for g in groups], np.array([g["mean"] for g in groups], dtype=float)
    place, width, rows = {name: i for i, name in enumerate(labels)}, means.shape[1], sum(g["n"] for g in groups)

    def spread(batches):
        for batch in batches:
            if len(batch):
                off = np.vstack(batch[vector].to_numpy()) - means[batch[label].map(place).to_numpy()]
                yield pd.DataFrame({"spread": [(off.T @ off).ravel()]})

    summed = vector_sum(train.select(label, vector).mapInPandas(spread, "spread array<double>"), [], "spread", "total").first()["total"]
    within = np.array(summed).reshape(width, width) / rows
    # few rows say little about how the components vary together: then the classes count as round
    trust = rows / (rows + width**2)
    within = trust * within + ((1 - trust) * np.trace(within) / width + 1e-9) * np.eye(width)
    weights = np.linalg.solve(within, means.T).T
    return labels, weights, -0.5 * (weights * means).sum(axis=1)


def predict_labels(rows: DataFrame, label: str, vector: str, out: str) -> DataFrame:
    """Add ``out``, the label that a linear discriminant analysis of the ``train`` rows predicts.

    Rare and frequent labels count alike.  All vectors have one length.  Without labels in ``train``, ``out`` is null.
    """
    train = rows.where(F.col("part") == "train")
    if train.isEmpty():
        return rows.withColumn(out, F.lit(None).cast("string"))
    labels, weights, offsets = _discriminant(train, label, vector)

    def predict(batches):
        for batch in batches:
            best = [int(np.argmax(weights @ v + offsets)) for v in batch[vector]]
            yield batch.assign(**{out: [labels[i] for i in best]})

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.mapInPandas(predict, f"{schema}, `{out}` string")
