"""Seeded splits and samples built on a skew-safe per-group rank.

Rows are ordered inside a group by ``md5(seed:...)``.  A plain window partitioned by the
group would put a hot group (one user holding a large share of all rows) into a single
task.  ``seeded_rank`` instead cuts every group into order-preserving buckets on the first
hex digits of the hash: per-bucket counts give each bucket's offset, and the window then
runs per (group, bucket), so a hot group is spread over up to ``16**prefix`` tasks while
the rank stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.order import DEFAULT_SEED, seeded_hash


def seeded_rank(
    df: DataFrame,
    group: list[str],
    hash_col: Column,
    tie: list[str],
    prefix: int = 2,
    rank_col: str = "pos",
    size_col: str | None = "n",
) -> DataFrame:
    """Add the 1-based position of each row inside its group, ordered by (hash, tie...).

    ``size_col`` (when given) holds the group's row count.
    """
    h = "__h"
    b = "__b"
    keyed = df.withColumn(h, hash_col).withColumn(b, F.substring(F.col(h), 1, prefix))
    counts = keyed.groupBy(*group, b).agg(F.count(F.lit(1)).alias("__c"))
    w_off = Window.partitionBy(*group).orderBy(b)
    offsets = counts.select(
        *group, b,
        (F.sum("__c").over(w_off) - F.col("__c")).alias("__off"),
        F.sum("__c").over(Window.partitionBy(*group)).alias("__n"),
    )
    w = Window.partitionBy(*group, b).orderBy(F.col(h), *[F.col(t) for t in tie])
    ranked = keyed.join(offsets, [*group, b], "inner").withColumn(
        rank_col, (F.row_number().over(w) + F.col("__off")).cast("bigint")
    )
    if size_col:
        ranked = ranked.withColumn(size_col, F.col("__n").cast("bigint"))
    return ranked.drop(h, b, "__off", "__n")


def train_size(n: Column, min_movies: int, min_train: int, ratio: float) -> Column:
    """Training rows for a group of n rows; n itself means the whole group trains."""
    t = F.floor(n.cast("double") * F.lit(float(ratio)))
    t = F.when(t < min_train, F.least(F.lit(min_train).cast("bigint"), n - 1)).otherwise(t)
    return F.when(n < min_movies, n).when((t < min_train) | (t >= n), n).otherwise(t)


def split_per_user(
    rows: DataFrame,
    user: str = "user_id",
    item: str = "item",
    min_movies: int = 20,
    min_train: int = 15,
    ratio: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tag every row ``train`` or ``test``: the first t rows of a user's seeded order train."""
    ranked = seeded_rank(rows, [user], seeded_hash(seed, user, item), [item])
    t = train_size(F.col("n"), min_movies, min_train, ratio)
    return ranked.withColumn("part", F.when(F.col("pos") <= t, F.lit("train")).otherwise(F.lit("test"))).drop("pos", "n")


def holdout_user(
    rows: DataFrame,
    user: str = "user_id",
    item: str = "item",
    ratio: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out the user with most rows (smallest id on ties).

    Their first ``max(1, floor(ratio * n))`` seeded rows are ``input``, the rest ``eval``;
    every other row is ``train``.
    """
    counts = rows.groupBy(user).agg(F.count(F.lit(1)).alias("__n"))
    chosen = counts.orderBy(F.desc("__n"), F.asc(user)).limit(1).select(F.col(user).alias("__u"), "__n")
    mine = rows.join(F.broadcast(chosen), rows[user] == chosen["__u"], "left_semi")
    ranked = seeded_rank(mine, [user], seeded_hash(seed, user, item), [item])
    cut = F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(float(ratio))))
    held = ranked.withColumn("part", F.when(F.col("pos") <= cut, F.lit("input")).otherwise(F.lit("eval"))).drop("pos", "n")
    others = rows.join(F.broadcast(chosen), rows[user] == chosen["__u"], "left_anti").withColumn("part", F.lit("train"))
    return held.unionByName(others)


def sample_groups(keys: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """At most n distinct keys in seeded order (ties by key); a top-n, so it stays small."""
    distinct = keys.select(key).distinct()
    return distinct.orderBy(seeded_hash(seed, key), F.col(key)).limit(n)
