"""Item-item collaborative filtering: cosine similarity, prediction, recommendation, metrics.

Ratings are long ``(user_id, item, rating)`` rows.  Similarity multiplies blocks of films, so
the pairs of films that a user rated are summed where they arise.  Predictions bring the
histories of users to the links of the films they ask for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.titles import title_key_catalog
from cinelake.operators.common import materialise, numbered, with_scalars
from cinelake.operators.pairs import paired_items


def item_similarity(
    ratings: DataFrame,
    min_common_users: int = 5,
    min_similarity: float = 0.0,
    user: str = "user_id",
    item: str = "item",
    rating: str = "rating",
) -> DataFrame:
    """Cosine of raw rating vectors (no centring), norms over all raters of each item.

    Keeps pairs ``item_a < item_b`` with at least ``min_common_users`` common raters and,
    when ``min_similarity > 0``, similarity above it.
    """
    pairs = paired_items(ratings, user, item, rating, min_common_users, cosine=True)
    out = pairs.select("item_a", "item_b", F.col("common").alias("common_users"), F.col("total").alias("similarity"))
    if min_similarity > 0:
        out = out.where(F.col("similarity") > F.lit(float(min_similarity)))
    return out


def directed(similarity: DataFrame) -> DataFrame:
    """Both directions of every pair as ``(item, neighbor, similarity)``."""
    fwd = similarity.select(F.col("item_a").alias("item"), F.col("item_b").alias("neighbor"), "similarity")
    bwd = similarity.select(F.col("item_b").alias("item"), F.col("item_a").alias("neighbor"), "similarity")
    return fwd.unionByName(bwd)


def pairs_with(similarity: DataFrame, items: DataFrame) -> DataFrame:
    """The pairs with at least one of their items in ``items``, which has each ``item`` once."""
    known = lambda end: items.select(F.col("item").alias(end), F.lit(True).alias(f"__{end}"))
    marked = similarity.join(known("item_a"), "item_a", "left").join(known("item_b"), "item_b", "left")
    return marked.where("__item_a or __item_b").select(similarity.columns)


def item_neighbors(similarity: DataFrame) -> DataFrame:
    """Each item's neighbours ranked by similarity descending, neighbour ascending."""
    w = Window.partitionBy("item").orderBy(F.desc("similarity"), F.asc("neighbor"))
    return directed(similarity).withColumn("rank", F.row_number().over(w).cast("bigint"))


def _numbered_links(similarity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The items of pairs with similarity > 0 by number ``idx``, and both directions of the pairs as ``(target, other, similarity)``."""
    links = directed(similarity).where(F.col("similarity") > 0)
    items = numbered(links.select("item").distinct(), "item", "idx")
    links = links.join(_index(items, "item", "target"), "item").join(_index(items, "neighbor", "other"), "neighbor")
    return items, links.select("target", "other", "similarity")


def _index(items: DataFrame, name: str, number: str) -> DataFrame:
    return items.select(F.col("item").alias(name), F.col("idx").cast("int").alias(number))


def _histories(history: DataFrame, items: DataFrame) -> DataFrame:
    """One row per user: the numbers of the rated items and the ratings."""
    rated = history.join(_index(items, "item", "other"), "item").groupBy("user_id").agg(F.collect_list(F.struct("other", F.col("rating").cast("double").alias("rating"))).alias("rated"))
    return rated.select("user_id", F.col("rated.other").alias("others"), F.col("rated.rating").alias("ratings"))


def _item_blocks(links: DataFrame, links_per_block: int) -> int:
    """Blocks of target items: enough for many tasks, and none with far more than ``links_per_block`` links."""
    size = links.count()
    return max(1, min(32, size // 50_000), -(-size // links_per_block))


def _predicted(asked: pd.DataFrame, near: pd.DataFrame, top_k: int, chunk: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Predictions of each user's ``targets``, for about ``chunk`` (target, rated item) pairs at a time."""
    span = int(max(near["other"].max(), asked["others"].map(np.max).max())) + 1
    links = near["target"].to_numpy(dtype=np.int64) * span + near["other"].to_numpy()
    order = np.argsort(links)
    links, closeness = links[order], near["similarity"].to_numpy()[order]
    wanted, known = asked["targets"].map(len).to_numpy(), asked["others"].map(len).to_numpy()
    block = np.cumsum(wanted * known) // chunk
    for _, rows in asked.groupby(block):
        wanted, known = rows["targets"].map(len).to_numpy(), rows["others"].map(len).to_numpy()
        target, other, rating = (np.concatenate(rows[name].to_numpy()) for name in ("targets", "others", "ratings"))
        user = np.repeat(np.arange(len(rows)), wanted)
        width = known[user]
        place = np.arange(width.sum()) + np.repeat((np.cumsum(known) - known)[user] - (np.cumsum(width) - width), width)
        ask = np.repeat(np.arange(len(target)), width)
        key = target.astype(np.int64)[ask] * span + other[place]
        at = np.minimum(np.searchsorted(links, key), len(links) - 1)
        linked = links[at] == key
        ask, place, weight = ask[linked], place[linked], closeness[at[linked]]
        if not len(ask):
            continue
        order = np.lexsort((other[place], -weight, ask))
        ask, place, weight = ask[order], place[order], weight[order]
        opens = np.flatnonzero(np.diff(ask, prepend=-1))
        rank = np.arange(len(ask)) - np.repeat(opens, np.diff(opens, append=len(ask)))
        weight = np.where(rank < top_k, weight, 0.0)
        predicted = np.add.reduceat(weight * rating[place], opens) / np.add.reduceat(weight, opens)
        yield pd.DataFrame({"user_id": rows["user_id"].to_numpy()[user[ask[opens]]], "target": target[ask[opens]], "predicted": predicted})


def predict_ratings(history: DataFrame, targets: DataFrame, similarity: DataFrame, top_k: int = 20, links_per_block: int = 4_000_000) -> DataFrame:
    """Predicted rating of each (user_id, item) target from the user's rated items.

    Among the user's history items with similarity > 0 to the target, the ``top_k`` most
    similar (ties by item) give ``sum(sim * rating) / sum(sim)``.  No qualifying item, no row.
    ``targets`` may carry an ``actual`` column, which is passed through.

    Each block of target items meets its links and the histories of the users who ask for one
    of them, so neither the neighbours of a target nor its rated ones are shuffled one by one.
    """
    items, links = _numbered_links(similarity)
    links = materialise(links)
    blocks = _item_blocks(links, links_per_block)
    block = F.pmod("target", F.lit(blocks)).alias("block")
    asked = targets.join(_index(items, "item", "target"), "item").groupBy("user_id", block).agg(F.collect_set("target").alias("targets"))
    asked = asked.join(_histories(history, items), "user_id")
    user_type = history.schema["user_id"].dataType.simpleString()
    schema = f"user_id {user_type}, target int, predicted double"

    def cell(asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = [] if asked.empty or near.empty else list(_predicted(asked, near, top_k))
        return pd.concat(found) if found else pd.DataFrame({"user_id": [], "target": [], "predicted": []})

    cells = asked.groupBy("block").cogroup(links.select("*", block).groupBy("block"))
    pred = cells.applyInPandas(cell, schema).join(_index(items, "item", "target"), "target").select("user_id", "item", "predicted")
    if "actual" in targets.columns:
        pred = pred.join(targets.select("user_id", "item", "actual"), ["user_id", "item"])
    return pred


def _best_unrated(history: pd.DataFrame, near: pd.DataFrame, top_k: int, n: int, decimals: int | None = None, chunk: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Each user's ``n`` best unrated targets among those in ``near``, for users whose whole ratings are in ``history``.

    Users are taken in runs with about ``chunk`` (rated film, neighbour) pairs, so memory stays level.
    """
    near = near.sort_values(["target", "similarity", "other"], ascending=[True, False, True])
    target, closeness = near["target"].to_numpy(), near["similarity"].to_numpy()
    by_other = np.argsort(near["other"].to_numpy(), kind="stable")
    others = near["other"].to_numpy()[by_other]
    history = history.sort_values("user_id")
    users, user = np.unique(history["user_id"].to_numpy(), return_inverse=True)
    rated, rating = history["other"].to_numpy(), history["rating"].to_numpy(dtype=float)
    first = np.searchsorted(others, rated, side="left")
    count = np.searchsorted(others, rated, side="right") - first
    films = max(int(target.max()), int(rated.max())) + 1
    ends = np.searchsorted(user, np.arange(len(users)), side="right")
    pairs = np.cumsum(count)[ends - 1]
    start = done = 0
    while start < len(history):
        last = max(np.searchsorted(pairs, done + chunk, side="right") - 1, user[start])
        rows = slice(start, ends[last])
        start, done = ends[last], pairs[last]
        width = count[rows]
        if not width.sum():
            continue
        inside = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        place = by_other[np.repeat(first[rows], width) + inside]
        who = np.repeat(user[rows], width)
        order = np.argsort(who * len(near) + place)
        place, who, given = place[order], who[order], np.repeat(rating[rows], width)[order]
        key = who * films + target[place]
        opens = np.flatnonzero(np.diff(key, prepend=-1))
        rank = np.arange(len(key)) - np.repeat(opens, np.diff(opens, append=len(key)))
        weight = np.where(rank < top_k, closeness[place], 0.0)
        predicted = np.add.reduceat(weight * given, opens) / np.add.reduceat(weight, opens)
        unrated = ~np.isin(key[opens], user[rows] * films + rated[rows])
        key, predicted = key[opens][unrated], predicted[unrated]
        if decimals is not None:
            predicted = np.round(predicted, decimals)
        best = np.lexsort((key, -predicted, key // films))
        who = key[best] // films
        opens = np.flatnonzero(np.diff(who, prepend=-1))
        top = best[np.arange(len(who)) - np.repeat(opens, np.diff(opens, append=len(who))) < n]
        yield pd.DataFrame({"user_id": users[key[top] // films], "target": key[top] % films, "predicted": predicted[top]})


def cf_recommend(
    history: DataFrame, similarity: DataFrame, top_k: int = 20, n: int = 10, users_per_block: int = 131_072, links_per_block: int = 4_000_000, decimals: int | None = None
) -> DataFrame:
    """Top n unrated items per user by predicted rating (ties by item), rounded to ``decimals`` if given.

    Blocks of users meet blocks of target items.  A task finds the ``top_k`` nearest rated
    items of each user and target in NumPy and passes on n rows per user, so the (user, rated
    item, neighbour) combinations are never shuffled.
    """
    items, links = _numbered_links(similarity)
    links = materialise(links)
    rated = materialise(_histories(history, items))
    user_blocks = max(1, -(-rated.count() // users_per_block))
    item_blocks = _item_blocks(links, links_per_block)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = rated.withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).cast("int")).withColumn("items", every(item_blocks))
    right = links.withColumn("items", F.pmod("target", F.lit(item_blocks))).withColumn("users", every(user_blocks))

    def cell(mine: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = []
        if not mine.empty and not near.empty:
            users = np.repeat(mine["user_id"].to_numpy(), mine["others"].map(len))
            rows = pd.DataFrame({"user_id": users, "other": np.concatenate(mine["others"].to_numpy()), "rating": np.concatenate(mine["ratings"].to_numpy())})
            found = list(_best_unrated(rows, near, top_k, n, decimals))
        return pd.concat(found) if found else pd.DataFrame({"user_id": np.empty(0, np.int64), "target": np.empty(0, np.int64), "predicted": np.empty(0)})

    cells = left.groupBy("users", "items").cogroup(right.groupBy("users", "items"))
    best = cells.applyInPandas(cell, "user_id bigint, target bigint, predicted double")
    w = Window.partitionBy("user_id").orderBy(F.desc("predicted"), F.asc("target"))
    top = best.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= n)
    return top.join(items, top["target"] == items["idx"]).select("user_id", "rank", "item", F.col("predicted").alias("predicted_rating"))


def cf_user_metrics(predictions: DataFrame, precision_k: int = 10, relevant_threshold: float = 4.0) -> DataFrame:
    """Per user: RMSE, MAE, prediction count and precision of the top min(k, count) predictions."""
    w = Window.partitionBy("user_id").orderBy(F.desc("predicted"), F.asc("item"))
    err = F.col("predicted") - F.col("actual")
    ranked = predictions.withColumn("__r", F.row_number().over(w))
    hit = (F.col("__r") <= precision_k) & (F.col("actual") >= relevant_threshold)
    agg = ranked.groupBy("user_id").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(hit).alias("__hits"),
    )
    return agg.select(
        "user_id", "rmse", "mae", "predictions",
        (F.col("__hits") / F.least(F.lit(precision_k), F.col("predictions"))).cast("double").alias("precision_at_k"),
    )


def cf_evaluation(user_metrics: DataFrame, test_users: DataFrame) -> DataFrame:
    """Mean of per-user metrics (0.0 when no user has predictions), coverage and counts."""
    m = user_metrics.agg(
        F.coalesce(F.avg("rmse"), F.lit(0.0)).alias("mean_rmse"),
        F.coalesce(F.avg("mae"), F.lit(0.0)).alias("mean_mae"),
        F.coalesce(F.avg("precision_at_k"), F.lit(0.0)).alias("mean_precision_at_k"),
        F.count(F.lit(1)).alias("users_with_predictions"),
        F.coalesce(F.sum("predictions"), F.lit(0)).cast("bigint").alias("total_predictions"),
    )
    u = test_users.agg(F.count_distinct("user_id").alias("users_evaluated"))
    return with_scalars(m, u).select(
        "mean_rmse", "mean_mae", "mean_precision_at_k",
        F.try_divide(F.col("users_with_predictions").cast("double"), F.col("users_evaluated")).alias("user_coverage"),
        "users_evaluated", "users_with_predictions", "total_predictions",
    )


def top_similar_pairs(similarity: DataFrame, n: int = 10) -> DataFrame:
    """The n most similar pairs (ties by item_a, item_b), ranked from 1."""
    order = [F.desc("similarity"), F.asc("item_a"), F.asc("item_b")]
    top = similarity.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "item_a", "item_b", "similarity")


def tightest_cluster(neighbors: DataFrame, n_items: int = 5) -> DataFrame:
    """The item whose n-1 nearest neighbours have the highest mean similarity, with them.

    Rows: the centre (role ``center``, similarity = that mean) and its neighbours (role
    ``neighbor``, similarity to the centre).  When no item has n-1 neighbours, the distinct
    endpoints of the top n-1 directed pairs, at most n, with role ``member`` and their best
    similarity among those pairs.
    """
    k = n_items - 1
    near = neighbors.where(F.col("rank") <= k)
    scored = near.groupBy("item").agg(F.avg("similarity").alias("mean_sim"), F.count(F.lit(1)).alias("cnt")).where(
        F.col("cnt") >= k
    )
    best = scored.orderBy(F.desc("mean_sim"), F.asc("item")).limit(1)
    center = best.select("item", F.lit("center").alias("role"), F.col("mean_sim").alias("similarity"))
    members = near.join(best.select("item"), "item", "left_semi").select(
        F.col("neighbor").alias("item"), F.lit("neighbor").alias("role"), "similarity"
    )
    found = center.unionByName(members)
    top_pairs = neighbors.orderBy(F.desc("similarity"), F.asc("item"), F.asc("neighbor")).limit(k)
    ends = top_pairs.select(F.col("item"), "similarity").unionByName(top_pairs.select(F.col("neighbor").alias("item"), "similarity"))
    fallback = (
        ends.groupBy("item").agg(F.max("similarity").alias("similarity"))
        .orderBy(F.desc("similarity"), F.asc("item")).limit(n_items)
        .select("item", F.lit("member").alias("role"), "similarity")
    )
    no_center = with_scalars(fallback, best.agg(F.count(F.lit(1)).alias("__c"))).where(F.col("__c") == 0).drop("__c")
    return found.unionByName(no_center)


def seed_neighbors(neighbors: DataFrame, seed: str, n: int = 4) -> DataFrame:
    """The n nearest distinct neighbours of the item(s) matching the seed title, ignoring case.

    The seed matches an item equal to it, or to its catalog title key, without regard to case.
    """
    spark = neighbors.sparkSession
    keys = spark.range(1).select(F.lower(F.lit(seed)).alias("k")).unionByName(
        spark.range(1).select(F.lower(title_key_catalog(F.lit(seed))).alias("k"))
    ).distinct()
    matched = neighbors.join(F.broadcast(keys), F.lower(neighbors["item"]) == keys["k"], "left_semi")
    best = matched.groupBy("neighbor").agg(F.max("similarity").alias("similarity"))
    order = [F.desc("similarity"), F.asc("neighbor")]
    top = best.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "neighbor", "similarity")


def similarity_submatrix(items: DataFrame, similarity: DataFrame) -> DataFrame:
    """Square matrix over a small set of chosen items: 1 on the diagonal, 0 for missing pairs.

    The items are gathered into one array, so ``items`` must be a short list (a top-n).
    """
    chosen = items.agg(F.array_sort(F.collect_set("item")).alias("__items"))
    grid = chosen.select(F.explode("__items").alias("row_item"), "__items").select(
        "row_item", F.explode("__items").alias("col_item")
    )
    d = directed(similarity).select(F.col("item").alias("row_item"), F.col("neighbor").alias("col_item"), F.col("similarity").alias("s"))
    return grid.join(d, ["row_item", "col_item"], "left").select(
        "row_item", "col_item",
        F.when(F.col("row_item") == F.col("col_item"), F.lit(1.0)).otherwise(F.coalesce("s", F.lit(0.0))).alias("similarity"),
    )


def user_top_rated(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Each user's mean rating and n highest-rated items (ties by item)."""
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("item"))
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("mean_rating"))
    top = ratings.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= n)
    return top.join(means, "user_id").select("user_id", "mean_rating", "rank", "item", "rating")
