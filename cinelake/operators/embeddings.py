"""Film text vectors: profiles, content-based recommendation, clustering and projection.

Vectors are ``ARRAY<DOUBLE>`` columns.  Grouped sums and means run through MLlib's
``Summarizer`` (a typed aggregate with map-side partial aggregation, so a critic holding a
large share of all reviews is pre-aggregated in every task before the shuffle).  Exact
top-k cosine search of many profiles against many items is a blocked matrix product:
profiles and items are hashed into blocks, each (profile block, item block) cell is one
cogrouped pandas task that multiplies the two blocks with NumPy and keeps only its top k
per profile, and a final per-profile top k merges the cells.  No pair table is ever
materialised or shuffled.  k-means and PCA are MLlib estimators; the Spark driver only
holds matrices sized by the vector width or the cluster count.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.order import DEFAULT_SEED, seeded_hash
from cinelake.functions.vectors import cosine, distance, norm, scale
from cinelake.operators.common import UNTIL_SETTLED, materialise, with_scalars
from cinelake.operators.ranks import average_rank
from cinelake.operators.splits import seeded_rank


def attach_vectors(rows: DataFrame, vectors: DataFrame, link: str = "movie_link", vector: str = "embedding") -> DataFrame:
    """Inner join on the link; rows whose vector is null are dropped."""
    return rows.join(vectors.where(F.col(vector).isNotNull()).select(link, vector), link, "inner")


def vector_sum(df: DataFrame, group: list[str], vector: str, out: str = "profile") -> DataFrame:
    """Element-wise sum of a vector column per group, with the row count ``n``."""
    summary = Summarizer.metrics("sum", "count")
    agg = df.groupBy(*group).agg(summary.summary(array_to_vector(F.col(vector))).alias("__s"))
    return agg.select(*group, vector_to_array(F.col("__s.sum")).alias(out), F.col("__s.count").cast("bigint").alias("n"))


def vector_mean(df: DataFrame, group: list[str], vector: str, out: str = "profile") -> DataFrame:
    """Element-wise mean of a vector column per group, with the row count ``n``."""
    summed = vector_sum(df, group, vector, out)
    return summed.select(*group, F.transform(F.col(out), lambda v: v / F.col("n")).alias(out), "n")


def mean_profile(scored: DataFrame, key: str = "critic_name", score: str = "review_score_numeric",
                 vector: str = "embedding", liked_above: float = 3.0) -> DataFrame:
    """Mean vector of the rows scored above ``liked_above``, per key."""
    return vector_mean(scored.where(F.col(score) > liked_above), [key], vector)


def weighted_profile(scored: DataFrame, key: str = "critic_name", score: str = "review_score_numeric",
                     vector: str = "embedding", min_rows: int = 5, centre: float = 2.5) -> DataFrame:
    """Sum of vectors weighted by ``(score - centre) / centre`` for keys with ``min_rows`` rows."""
    w = (F.col(score) - F.lit(centre)) / F.lit(centre)
    weighted = scored.select(key, scale(F.col(vector), w).alias("__v"))
    return vector_sum(weighted, [key], "__v").where(F.col("n") >= min_rows)


# ---- exact top-k cosine -------------------------------------------------------------------

def _block_count(rows: int, per_block: int) -> int:
    return max(1, math.ceil(rows / per_block))


def top_k_cosine(profiles: DataFrame, items: DataFrame, seen: DataFrame | None, k: int, **names) -> DataFrame:
    """``top_k_products`` by cosine.  Profiles or items of zero length have none and take no part."""
    return top_k_products(profiles, items, seen, k, cosine=True, **names)


def top_k_products(
    profiles: DataFrame,
    items: DataFrame,
    seen: DataFrame | None,
    k: int,
    key: str = "critic_name",
    item: str = "movie_link",
    profile_col: str = "profile",
    vector: str = "embedding",
    profiles_per_block: int = 1024,
    items_per_block: int = 4096,
    cosine: bool = False,
) -> DataFrame:
    """``(key, rank, item, score)``: per profile the k items of highest inner product, ties by item.

    Items in ``seen`` (``key``, ``item`` pairs) are excluded.  Work is profiles x items multiply-adds, done
    block by block in NumPy; only k rows per profile and block leave a task.
    """
    usable = norm(F.col("vec")) > 0 if cosine else F.col("vec").isNotNull()
    p = profiles.select(F.col(key).alias("key"), F.col(profile_col).alias("vec")).where(usable)
    it = items.select(F.col(item).alias("item"), F.col(vector).alias("vec")).where(usable)
    p = materialise(p)
    it = materialise(it)
    bp = _block_count(p.count(), profiles_per_block)
    bi = _block_count(it.count(), items_per_block)
    pblock = F.pmod(F.xxhash64("key"), F.lit(bp)).cast("int").alias("pb")
    iblock = F.pmod(F.xxhash64("item"), F.lit(bi)).cast("int").alias("ib")
    left = p.select("key", "vec", pblock).withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(bi - 1))))
    if seen is not None:
        s = seen.select(F.col(key).alias("key"), F.col(item).alias("item")).distinct().select(
            "key", "item", iblock
        ).groupBy("key", "ib").agg(F.collect_list("item").alias("seen"))
        left = left.join(s, ["key", "ib"], "left")
    else:
        left = left.withColumn("seen", F.lit(None).cast("array<string>"))
    right = it.select("item", "vec", iblock).withColumn("pb", F.explode(F.sequence(F.lit(0), F.lit(bp - 1))))

    def cell(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return pd.DataFrame({"key": pd.Series(dtype=object), "item": pd.Series(dtype=object), "score": pd.Series(dtype=float)})
        pm = np.vstack(lpdf["vec"].to_numpy())
        im = np.vstack(rpdf["vec"].to_numpy())
        scores = pm @ im.T
        if cosine:
            scores /= np.outer(np.linalg.norm(pm, axis=1), np.linalg.norm(im, axis=1))
        names = rpdf["item"].to_numpy(dtype=object)
        pos = {name: j for j, name in enumerate(names)}
        keys, picked, vals = [], [], []
        for i, (kname, seen_items) in enumerate(zip(lpdf["key"], lpdf["seen"])):
            row = scores[i].copy()
            if seen_items is not None:
                idx = [pos[x] for x in seen_items if x in pos]
                row[idx] = -np.inf
            valid = np.isfinite(row)
            if not valid.any():
                continue
            take = min(k, int(valid.sum()))
            kth = np.partition(row[valid], -take)[-take]
            cand = np.nonzero(valid & (row >= kth))[0]
            order = sorted(cand, key=lambda j: (-row[j], names[j]))[:take]
            keys += [kname] * len(order)
            picked += [names[j] for j in order]
            vals += [float(row[j]) for j in order]
        return pd.DataFrame({"key": pd.Series(keys, dtype=object), "item": pd.Series(picked, dtype=object), "score": pd.Series(vals, dtype=float)})

    cells = left.groupBy("pb", "ib").cogroup(right.groupBy("pb", "ib")).applyInPandas(
        lambda l, r: cell(l, r), "key string, item string, score double"
    )
    w = Window.partitionBy("key").orderBy(F.desc("score"), F.asc("item"))
    ranked = cells.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
    return ranked.select(F.col("key").alias(key), "rank", F.col("item").alias(item), "score")


# ---- ranks and correlation ----------------------------------------------------------------

def spearman_per_group(df: DataFrame, group: list[str], x: str, y: str) -> DataFrame:
    """Spearman correlation of x and y per group; null when either side is constant."""
    rx = average_rank(df.select(*group, x, y), group, x, "__rx")
    both = average_rank(rx, group, y, "__ry")
    return both.groupBy(*group).agg(
        F.try_divide(F.covar_pop("__rx", "__ry"), F.stddev_pop("__rx") * F.stddev_pop("__ry")).alias("spearman"),
        F.count(F.lit(1)).alias("n"),
    )


# ---- clustering and projection ------------------------------------------------------------

def stand_in_cluster(vector: Column, width: int = 19) -> Column:
    """A fixed labelling: index of the largest of the first ``width`` values."""
    from cinelake.functions.vectors import argmax_prefix

    return argmax_prefix(vector, width)


def kmeans_labels(vectors: DataFrame, k: int, seed: int = DEFAULT_SEED, key: str = "movie_link",
                  vector: str = "embedding") -> tuple[DataFrame, float]:
    """Euclidean k-means labels ``(key, cluster)`` and the cost of the fit, which ends when the centres stand still."""
    feats = vectors.where(F.col(vector).isNotNull()).select(key, array_to_vector(F.col(vector)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=UNTIL_SETTLED, featuresCol="features").fit(feats)
    labels = model.transform(feats).select(key, F.col("prediction").cast("bigint").alias("cluster"))
    return labels, model.summary.trainingCost


def davies_bouldin(labelled: DataFrame, label: str = "cluster", vector: str = "embedding") -> DataFrame:
    """One row ``(clusters, davies_bouldin)``; the index is null with fewer than two clusters.

    Centroids and mean member distances are Spark aggregates; the k centroids (k by the
    vector width) are then compared on the Spark driver.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(vector).isNotNull()).select(label, vector)
    cents = vector_mean(rows, [label], vector, "centroid")
    spread = rows.join(cents.select(label, "centroid"), label).groupBy(label).agg(
        F.avg(distance(F.col(vector), F.col("centroid"))).alias("s")
    )
    got = cents.join(spread, label).select(label, "centroid", "s").collect()
    k = len(got)
    if k < 2:
        return spark.createDataFrame([(k, None)], "clusters bigint, davies_bouldin double")
    c = np.array([r["centroid"] for r in got], dtype=float)
    s = np.array([r["s"] for r in got], dtype=float)
    d = np.sqrt(((c[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (s[:, None] + s[None, :]) / d
    np.fill_diagonal(ratio, -np.inf)
    return spark.createDataFrame([(k, float(np.max(ratio, axis=1).mean()))], "clusters bigint, davies_bouldin double")


def select_k(vectors: DataFrame, k_values=range(2, 21), seed: int = DEFAULT_SEED, key: str = "movie_link",
             vector: str = "embedding") -> DataFrame:
    """``(k, davies_bouldin, cost, best)`` for every k; the first lowest score is best."""
    spark = vectors.sparkSession
    data = materialise(vectors.where(F.col(vector).isNotNull()).select(key, vector))
    rows = []
    for k in k_values:
        labels, cost = kmeans_labels(data, k, seed, key, vector)
        db = davies_bouldin(labels.join(data, key), "cluster", vector).first()["davies_bouldin"]
        rows.append((k, db, float(cost)))
    scored = [r for r in rows if r[1] is not None]
    best = min(scored, key=lambda r: (r[1], r[0]))[0] if scored else None
    return spark.createDataFrame(
        [(k, db, cost, k == best) for k, db, cost in rows], "k bigint, davies_bouldin double, cost double, best boolean"
    )


def pca_project(vectors: DataFrame, key: str = "movie_link", vector: str = "embedding") -> DataFrame:
    """Two centred principal coordinates ``(key, x, y)``.

    Axes are the top two covariance eigenvectors (MLlib ``PCA``); coordinates are taken
    from the centred vectors, and each axis' sign makes the row with the smallest key
    non-negative.
    """
    data = vectors.where(F.col(vector).isNotNull()).select(key, vector)
    mean = vector_mean(data.withColumn("__g", F.lit(0)), ["__g"], vector, "mean").select("mean")
    centred = with_scalars(data, mean).select(
        key, F.zip_with(F.col(vector), F.col("mean"), lambda a, b: a - b).alias("__c")
    )
    centred = materialise(centred)
    model = PCA(k=2, inputCol="features").fit(centred.select(array_to_vector("__c").alias("features")))
    pc = model.pc.toArray()
    axes = [F.array(*[F.lit(float(v)) for v in pc[:, j]]) for j in range(2)]
    proj = centred.select(
        key, *[F.aggregate(F.zip_with(F.col("__c"), axes[j], lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v).alias(n)
               for j, n in enumerate(["x", "y"])]
    )
    first = proj.orderBy(key).limit(1).first()
    sx = -1.0 if first is not None and first["x"] < 0 else 1.0
    sy = -1.0 if first is not None and first["y"] < 0 else 1.0
    return proj.select(key, (F.col("x") * sx).alias("x"), (F.col("y") * sy).alias("y"))


# ---- text vectors -------------------------------------------------------------------------

def token_vectors(tokens: Column, dim: int, seed: int = DEFAULT_SEED) -> Column:
    """A deterministic pseudo-random unit-scale vector per token (feature hashing of the
    token with each coordinate index), computed as a JVM expression."""
    idx = F.sequence(F.lit(0), F.lit(dim - 1))
    return F.transform(idx, lambda i: (F.pmod(F.xxhash64(F.lit(seed), tokens, i), F.lit(2001)) - 1000) / F.lit(1000.0))


def mean_pool_tokens(texts: DataFrame, key: str, text: str, dim: int = 48, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(key, embedding, tokens)``: the mean of the token vectors of each text.

    Tokens are lower-cased runs of letters and digits.  Only real tokens are pooled (no
    padding), so a text's vector does not depend on what else is in its batch; texts
    without tokens get no row.
    """
    toks = texts.select(key, F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(?U)[\p{L}\p{N}]+"), 0)).alias("tok"))
    vecs = toks.select(key, token_vectors(F.col("tok"), dim, seed).alias("__v"))
    pooled = vector_mean(vecs, [key], "__v", "embedding")
    return pooled.select(key, "embedding", F.col("n").alias("tokens"))


def sample_per_cluster(labelled: DataFrame, cluster: str = "cluster", key: str = "movie_link", n: int = 10,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to n keys per cluster in seeded order (``md5('<seed>:<key>')``, ties by key)."""
    ranked = seeded_rank(labelled.select(cluster, key), [cluster], seeded_hash(seed, key), [key], size_col=None)
    return ranked.where(F.col("pos") <= n).select(cluster, key)


def cosine_to(vectors: DataFrame, profile: DataFrame, vector: str = "embedding") -> DataFrame:
    """Cosine of every vector to a one-row profile (broadcast, so no pair table)."""
    return with_scalars(vectors, profile.select("profile")).withColumn("score", cosine(F.col(vector), F.col("profile")))
