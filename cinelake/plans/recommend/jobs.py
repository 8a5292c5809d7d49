"""Recommendation jobs: rule mining and item-item collaborative filtering, with evaluation.

Both recommenders follow the same lazy plan: cleaned ratings -> seeded per-user split ->
fit on the training part -> score the held-out part.  Shuffles are by user (split,
baskets), by item pair (similarity, pairs) and by (user, target) (prediction).  Nothing
is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.order import DEFAULT_SEED, seeded_hash
from cinelake.operators import cleaning, comparison, factors, rules, similarity, splits
from cinelake.operators.common import materialise, with_scalars
from cinelake.operators.profiling import histogram as histogram_op
from cinelake.plans.catalog.jobs import clean_ratings
from cinelake.plans.common import load, output_dir, write_parquet

PACKAGE = __name__.rsplit(".", 1)[0]

# split and threshold settings used by the registered jobs
MIN_MOVIES = 20
MIN_TRAIN = 15
TRAIN_RATIO = 0.8
MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.25
LIKED_RATING = 3.0
MIN_COMMON_USERS = 2
TOP_K_SIMILAR = 20
TOP_N = 10
SEED_TITLE = "Last Lighthouse, The (1997)"


# ---- ratings and splits -----------------------------------------------------------------

def deduped(spark: SparkSession, root: str, min_rating: float = 0.0) -> DataFrame:
    return cleaning.dedupe_ratings(clean_ratings(spark, root), min_rating)


def split_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated ratings tagged train/test by the seeded per-user split."""
    return splits.split_per_user(deduped(spark, root), min_movies=MIN_MOVIES, min_train=MIN_TRAIN, ratio=TRAIN_RATIO)


def holdout_user(spark: SparkSession, root: str) -> DataFrame:
    return splits.holdout_user(deduped(spark, root), ratio=TRAIN_RATIO)


def sample_users(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """All rows of at most n seeded test users."""
    split = split_per_user(spark, root)
    chosen = splits.sample_groups(split.where(F.col("part") == "test"), "user_id", n, DEFAULT_SEED)
    return split.join(F.broadcast(chosen), "user_id", "left_semi")


def interaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct users and distinct items overall and per split part."""
    split = split_per_user(spark, root)
    tagged = split.select("user_id", "item", F.explode(F.array(F.lit("all"), F.col("part"))).alias("part"))
    counts = tagged.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"), F.count_distinct("item").alias("items")
    )
    parts = spark.range(1).select(F.explode(F.array(F.lit("all"), F.lit("train"), F.lit("test"))).alias("part"))
    return parts.join(counts, "part", "left").fillna(0)


def active_users(spark: SparkSession, root: str, min_count: int = 20) -> DataFrame:
    """Users with at least min_count ratings, and the critic with the most graded reviews."""
    users = deduped(spark, root).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    critics = cleaning.clean_reviews(load(spark, root, "reviews")).groupBy("critic_name").agg(F.count(F.lit(1)).alias("n"))
    top = critics.orderBy(F.desc("n"), F.asc("critic_name")).limit(1)
    return users.select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("id"), "n").unionByName(
        top.select(F.lit("critic").alias("kind"), F.col("critic_name").alias("id"), "n")
    )


# ---- association rules ------------------------------------------------------------------

def basket_rows(spark: SparkSession, root: str) -> DataFrame:
    return rules.basket_rows(clean_ratings(spark, root), LIKED_RATING)


def baskets(spark: SparkSession, root: str) -> DataFrame:
    return rules.baskets(basket_rows(spark, root))


def basket_split(spark: SparkSession, root: str) -> DataFrame:
    return splits.split_per_user(basket_rows(spark, root), min_movies=MIN_MOVIES, min_train=MIN_TRAIN, ratio=TRAIN_RATIO)


def _train_test(spark: SparkSession, root: str):
    split = basket_split(spark, root)
    return split.where(F.col("part") == "train").drop("part"), split.where(F.col("part") == "test").drop("part")


def frequent_items(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _train_test(spark, root)
    return rules.frequent_items(train, MIN_SUPPORT)


def frequent_pairs(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _train_test(spark, root)
    return rules.frequent_pairs(train, rules.frequent_items(train, MIN_SUPPORT), MIN_SUPPORT)


def _rules_from(train: DataFrame) -> DataFrame:
    items = rules.frequent_items(train, MIN_SUPPORT)
    return rules.association_rules(rules.frequent_pairs(train, items, MIN_SUPPORT), items, MIN_CONFIDENCE)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _train_test(spark, root)
    return _rules_from(train)


def top_rules(spark: SparkSession, root: str) -> DataFrame:
    return rules.top_rules(association_rules(spark, root), TOP_N)


def rule_recommend(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _train_test(spark, root)
    return rules.rule_recommend(train, _rules_from(train))


def rule_hits(spark: SparkSession, root: str) -> DataFrame:
    train, test = _train_test(spark, root)
    return rules.rule_hits(train, test, rules.rule_recommend(train, _rules_from(train)))


def rule_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_evaluation(rule_hits(spark, root))


def rule_mining_evaluation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mine rules on the training baskets, write itemsets and rules, score on held-out films."""
    out = output_dir(spark, "rule_mining", out_dir)
    train, test = _train_test(spark, root)
    train = write_parquet(train, f"{out}/train_baskets")
    test = write_parquet(test, f"{out}/test_baskets")
    items = rules.frequent_items(train, MIN_SUPPORT)
    pairs = rules.frequent_pairs(train, items, MIN_SUPPORT)
    itemsets = items.select(F.array("item").alias("itemset"), "baskets", "support", F.lit(1).alias("length")).unionByName(
        pairs.select(F.array("item_a", "item_b").alias("itemset"), "baskets", "support", F.lit(2).alias("length"))
    )
    itemsets.write.mode("overwrite").parquet(f"{out}/itemsets")
    mined = write_parquet(rules.association_rules(pairs, items, MIN_CONFIDENCE), f"{out}/rules")
    evaluation = rules.rule_evaluation(rules.rule_hits(train, test, rules.rule_recommend(train, mined)))
    count = mined.agg(F.count(F.lit(1)).alias("rule_count"))
    return with_scalars(count, evaluation)


# ---- item-item collaborative filtering --------------------------------------------------

def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    return similarity.item_similarity(deduped(spark, root), MIN_COMMON_USERS)


def item_neighbors(spark: SparkSession, root: str) -> DataFrame:
    return similarity.item_neighbors(item_similarity(spark, root))


def _cf_split(spark: SparkSession, root: str):
    split = split_per_user(spark, root)
    return split.where(F.col("part") == "train").drop("part"), split.where(F.col("part") == "test").drop("part")


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Held-out ratings predicted from similarities fitted on the training part."""
    train, test = map(materialise, _cf_split(spark, root))
    sims = materialise(similarity.item_similarity(train, MIN_COMMON_USERS))
    targets = test.select("user_id", "item", F.col("rating").alias("actual"))
    return similarity.predict_ratings(train, targets, sims, TOP_K_SIMILAR).select("user_id", "item", "predicted", "actual")


def cf_user_metrics(spark: SparkSession, root: str) -> DataFrame:
    return similarity.cf_user_metrics(predict_ratings(spark, root), TOP_N, 4.0)


def cf_evaluation(spark: SparkSession, root: str) -> DataFrame:
    _, test = _cf_split(spark, root)
    return similarity.cf_evaluation(cf_user_metrics(spark, root), test)


def item_cf_evaluation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit similarities on the training split (written out) and evaluate predictions of held-out rows."""
    out = output_dir(spark, "item_cf", out_dir)
    train, test = map(materialise, _cf_split(spark, root))
    sims = write_parquet(similarity.item_similarity(train, MIN_COMMON_USERS), f"{out}/similarity")
    targets = test.select("user_id", "item", F.col("rating").alias("actual"))
    preds = similarity.predict_ratings(train, targets, sims, TOP_K_SIMILAR)
    return similarity.cf_evaluation(similarity.cf_user_metrics(preds, TOP_N, 4.0), test)


def cf_recommend(spark: SparkSession, root: str) -> DataFrame:
    ratings = materialise(deduped(spark, root))
    return similarity.cf_recommend(ratings, materialise(similarity.item_similarity(ratings, MIN_COMMON_USERS)), TOP_K_SIMILAR, TOP_N)


def cf_recommendations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Top ten unrated films for every user, written out and read back."""
    out = output_dir(spark, "cf_recommendations", out_dir)
    ratings = materialise(deduped(spark, root))
    sims = write_parquet(similarity.item_similarity(ratings, MIN_COMMON_USERS), f"{out}/similarity")
    recs = similarity.cf_recommend(ratings, sims, TOP_K_SIMILAR, TOP_N)
    return write_parquet(recs, f"{out}/recommendations")


def top_similar_pairs(spark: SparkSession, root: str) -> DataFrame:
    return similarity.top_similar_pairs(item_similarity(spark, root), TOP_N)


def tightest_cluster(spark: SparkSession, root: str) -> DataFrame:
    return similarity.tightest_cluster(item_neighbors(spark, root), 5)


def seed_neighbors(spark: SparkSession, root: str, seed: str = SEED_TITLE) -> DataFrame:
    return similarity.seed_neighbors(item_neighbors(spark, root), seed, 4)


def similarity_submatrix(spark: SparkSession, root: str) -> DataFrame:
    sims = materialise(item_similarity(spark, root))
    members = similarity.tightest_cluster(similarity.item_neighbors(sims), 5)
    return similarity.similarity_submatrix(members, sims)


def user_top_rated(spark: SparkSession, root: str) -> DataFrame:
    return similarity.user_top_rated(deduped(spark, root), 5)


def histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of item-pair similarities."""
    return histogram_op(materialise(item_similarity(spark, root).select("similarity")), "similarity", bins)


# ---- latent factors ----------------------------------------------------------------------

def latent_factor_recommend(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Learn user and film factors on the training split, write ten films per user and report the error."""
    out = output_dir(spark, "latent_factors", out_dir)
    split = materialise(split_per_user(spark, root))
    train, test = split.where(F.col("part") == "train"), split.where(F.col("part") == "test")
    model = factors.fit_rating_model(train)
    if model:
        factors.recommend(model, split, TOP_N).write.mode("overwrite").parquet(f"{out}/recommendations")
    return write_parquet(factors.holdout_error(train, test, model), f"{out}/error")


# ---- one user, and all recommenders ------------------------------------------------------

def recommend_for_user(spark: SparkSession, root: str, user_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Predict a user's unrated films from the first part of their ratings, and compare with the rest.

    The user (the smallest id by default) takes no part in the similarities.  Writes all
    predictions, the ten highest, and the errors on the held-out films; a user without ratings
    gives no rows.
    """
    out = output_dir(spark, "user_recommendations", out_dir)
    ratings = materialise(deduped(spark, root))
    if user_id is None:
        user_id = ratings.agg(F.min("user_id")).first()[0]
    chosen = F.col("user_id").eqNullSafe(F.lit(user_id).cast("bigint"))
    own = splits.seeded_rank(ratings.where(chosen), ["user_id"], seeded_hash(DEFAULT_SEED, "user_id", "item"), ["item"])
    own = materialise(own.withColumn("known", F.col("pos") <= F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(TRAIN_RATIO)))))
    history, held_out = own.where("known").select("user_id", "item", "rating"), own.where("not known")
    links = similarity.item_similarity(ratings.where(~chosen), MIN_COMMON_USERS)
    links = materialise(similarity.pairs_with(links, materialise(history.select("item").distinct())))
    near = similarity.directed(links).where(F.col("similarity") > 0).join(history.select("user_id", F.col("item").alias("neighbor")), "neighbor")
    targets = near.select("user_id", "item").distinct().join(history, ["user_id", "item"], "left_anti")
    predicted = similarity.predict_ratings(history, targets, links, TOP_K_SIMILAR)
    actual = held_out.select("user_id", "item", F.col("rating").alias("actual"))
    predicted = write_parquet(predicted.join(actual, ["user_id", "item"], "left"), f"{out}/predictions")
    predicted.orderBy(F.desc("predicted"), "item").limit(TOP_N).write.mode("overwrite").parquet(f"{out}/top")
    similarity.cf_user_metrics(predicted.where("actual is not null"), TOP_N, 4.0).write.mode("overwrite").json(f"{out}/errors")
    return predicted.select("item", F.col("predicted").alias("predicted_rating"), F.col("actual").alias("actual_rating"))


def recommender_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Association rules, item similarity and plain popularity, each with ten films for every test user."""
    split = materialise(split_per_user(spark, root))
    train, test = split.where("part = 'train'").drop("part"), split.where("part = 'test'").drop("part")
    users = materialise(test.select("user_id").distinct())
    liked = materialise(train.where(F.col("rating") >= LIKED_RATING).select("user_id", "item"))
    fired = rules.rule_recommend(liked.join(users, "user_id", "left_semi"), materialise(_rules_from(liked)))
    links = materialise(similarity.item_similarity(train, MIN_COMMON_USERS))
    recommended = {
        "popularity": comparison.popular_items(train, users, TOP_N),
        "rules": comparison.best_unrated(fired.select("user_id", "item", F.col("avg_score").alias("score")), train, TOP_N),
        "similar_items": similarity.cf_recommend(train.join(users, "user_id", "left_semi"), links, TOP_K_SIMILAR, TOP_N, decimals=9).select("user_id", "item"),
    }
    return comparison.compare_recommenders({name: materialise(rows) for name, rows in recommended.items()}, test)
