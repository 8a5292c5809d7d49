"""Film text vector jobs: taste profiles, content-based recommendation and validation,
clustering, projection and genre mixes per cluster.

Critic profiles are grouped vector aggregates; recommendation is a blocked exact top-k
cosine search; clustering and projection are MLlib estimators over the vectors.  Jobs
that score one fixed labelling use a stand-in cluster, the index of the largest of the
first 19 vector values, so their results can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.order import DEFAULT_SEED, seeded_hash
from cinelake.functions.text import fill_blank
from cinelake.functions.titles import title_key_plain
from cinelake.operators import cleaning, embeddings as emb, rollups
from cinelake.operators.classify import predict_labels, split_labelled
from cinelake.operators.common import materialise
from cinelake.operators.encoding import Encoder, encode_texts
from cinelake.operators.neighbors import nearest_neighbors
from cinelake.operators.profiling import histogram
from cinelake.operators.splits import seeded_rank
from cinelake.operators.scores import predict_scores, score_error
from cinelake.plans.catalog.jobs import clean_ratings, merged_catalog
from cinelake.plans.common import load, output_dir, write_parquet

PACKAGE = __name__.rsplit(".", 1)[0]

KMEANS_K = 9
RECOMMEND_TOP = 5
WEIGHTED_TOP = 30
MIN_WEIGHTED_ROWS = 5
SPEARMAN_MIN_ROWS = 20
SPEARMAN_TRAIN = 0.8
SPEARMAN_MIN_TEST = 5
LIKED_ABOVE = 3.0
UNKNOWN_GENRES = ("Unknown", "(no genres listed)")


def vectors(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "movie_vectors")


def non_null_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vectors(spark, root).where(F.col("embedding").isNotNull())


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_reviews(load(spark, root, "reviews"))


def attach_vectors(spark: SparkSession, root: str) -> DataFrame:
    reviews = clean_reviews(spark, root).select("line_no", "critic_name", "movie_link", "review_score_numeric")
    return emb.attach_vectors(reviews, vectors(spark, root)).select(
        "line_no", "critic_name", "movie_link", "review_score_numeric", "embedding"
    )


def mean_profile(spark: SparkSession, root: str) -> DataFrame:
    return emb.mean_profile(attach_vectors(spark, root), liked_above=LIKED_ABOVE)


def weighted_profile(spark: SparkSession, root: str) -> DataFrame:
    return emb.weighted_profile(attach_vectors(spark, root), min_rows=MIN_WEIGHTED_ROWS)


def _seen(spark: SparkSession, root: str) -> DataFrame:
    return clean_reviews(spark, root).select("critic_name", "movie_link")


def content_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Five unreviewed films closest to each critic's liked-film vector."""
    return emb.top_k_cosine(mean_profile(spark, root), non_null_vectors(spark, root), _seen(spark, root), RECOMMEND_TOP)


def critic_content_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Thirty unreviewed films closest to each critic's score-weighted taste vector."""
    return emb.top_k_cosine(weighted_profile(spark, root), non_null_vectors(spark, root), _seen(spark, root), WEIGHTED_TOP)


def more_like_this(spark: SparkSession, root: str) -> DataFrame:
    """The ten films whose synopsis vectors are closest to each film's own."""
    return nearest_neighbors(vectors(spark, root))


def top_critic(spark: SparkSession, root: str) -> DataFrame:
    """The critic with most cleaned reviews, ties by smallest name."""
    counts = clean_reviews(spark, root).groupBy("critic_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("critic_name")).limit(1).select("critic_name")


def seen_unseen_similarity(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Histogram of the top critic's liked-profile cosine to every film, by reviewed or not."""
    critic = F.broadcast(top_critic(spark, root))
    scored = attach_vectors(spark, root).join(critic, "critic_name", "left_semi")
    profile = emb.mean_profile(scored, liked_above=LIKED_ABOVE)
    seen = _seen(spark, root).join(critic, "critic_name", "left_semi").select("movie_link").distinct().withColumn(
        "seen", F.lit(True)
    )
    sims = emb.cosine_to(non_null_vectors(spark, root), profile).join(seen, "movie_link", "left").select(
        F.coalesce("seen", F.lit(False)).alias("seen"), "score"
    )
    return histogram(sims, "score", bins, by=["seen"])


def content_spearman(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-critic Spearman correlation of liked-profile cosine against held-out scores."""
    rows = attach_vectors(spark, root)
    ranked = seeded_rank(
        rows, ["critic_name"], seeded_hash(DEFAULT_SEED, "critic_name", "movie_link", "line_no"), ["movie_link", "line_no"]
    )
    ranked = ranked.where(F.col("n") >= SPEARMAN_MIN_ROWS).withColumn(
        "part", F.when(F.col("pos") <= F.floor(F.col("n") * F.lit(SPEARMAN_TRAIN)), "train").otherwise("test")
    )
    ranked = materialise(ranked)
    test = ranked.where(F.col("part") == "test")
    enough = test.groupBy("critic_name").agg(F.count(F.lit(1)).alias("t")).where(F.col("t") >= SPEARMAN_MIN_TEST)
    profiles = emb.mean_profile(ranked.where(F.col("part") == "train"), liked_above=LIKED_ABOVE)
    scored = test.join(enough, "critic_name", "left_semi").join(profiles.select("critic_name", "profile"), "critic_name")
    scored = scored.select("critic_name", emb.cosine(F.col("embedding"), F.col("profile")).alias("cos"), "review_score_numeric")
    per = emb.spearman_per_group(scored.where(F.col("cos").isNotNull()), ["critic_name"], "cos", "review_score_numeric")
    good = per.where(F.col("spearman").isNotNull() & ~F.isnan("spearman"))
    return good.agg(F.count(F.lit(1)).cast("bigint").alias("critics"), F.avg("spearman").alias("mean_spearman"))


# ---- clustering and projection ----------------------------------------------------------

def kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    labels, _ = emb.kmeans_labels(non_null_vectors(spark, root), KMEANS_K, DEFAULT_SEED)
    return labels


def stand_in(spark: SparkSession, root: str) -> DataFrame:
    return non_null_vectors(spark, root).select("movie_link", "embedding", emb.stand_in_cluster(F.col("embedding")).alias("cluster"))


def davies_bouldin(spark: SparkSession, root: str) -> DataFrame:
    return emb.davies_bouldin(stand_in(spark, root))


def select_k(spark: SparkSession, root: str) -> DataFrame:
    return emb.select_k(non_null_vectors(spark, root))


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    return emb.pca_project(non_null_vectors(spark, root))


def cluster_catalog_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pick k by Davies-Bouldin over 2..20, cluster by k-means, project to two coordinates."""
    data = materialise(non_null_vectors(spark, root))
    scores = emb.select_k(data)
    best = scores.where(F.col("best")).first()
    k = int(best["k"]) if best is not None else 2
    labels, _ = emb.kmeans_labels(data, k, DEFAULT_SEED)
    coords = emb.pca_project(data)
    out = labels.join(coords, "movie_link").select("movie_link", "cluster", "x", "y", F.lit(k).cast("bigint").alias("k"))
    return write_parquet(out, f"{output_dir(spark, 'catalog_clusters', out_dir)}/clusters")


def sample_per_cluster(spark: SparkSession, root: str) -> DataFrame:
    return emb.sample_per_cluster(stand_in(spark, root))


# ---- genre mixes ------------------------------------------------------------------------

def genre_points(spark: SparkSession, root: str) -> DataFrame:
    """One row per film and genre tag with plot coordinates and the stand-in cluster."""
    details = cleaning.clean_details(load(spark, root, "movie_details")).select("movie_link", "title").distinct()
    genres = rollups.ratings_per_movie(clean_ratings(spark, root), with_lists=False).select("title_normalized", "lm_genre")
    films = stand_in(spark, root).join(details, "movie_link").withColumn(
        "title_normalized", F.coalesce(title_key_plain(F.col("title")), F.lit(""))
    ).join(genres, "title_normalized")
    tags = films.select(
        "movie_link", F.get(F.col("embedding"), 0).alias("x"), F.get(F.col("embedding"), 1).alias("y"), "cluster",
        F.explode(F.split(F.col("lm_genre"), r"[|]")).alias("genre"),
    )
    return tags.where(F.col("genre").isNotNull() & ~F.col("genre").isin(*UNKNOWN_GENRES)).distinct()


def first_genre(tags: Column) -> Column:
    """The first of the pipe-separated tags, or null where it names no genre."""
    first = F.get(F.split(tags, "[|]"), 0)
    return F.when(~first.isin("", "(no genres listed)"), first)


def fill_missing_genres(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Learn genres from synopsis vectors, predict one for every film and store known or else predicted genres."""
    titles = cleaning.clean_details(load(spark, root, "movie_details")).groupBy("movie_link").agg(F.min("title").alias("title"))
    genres = rollups.ratings_per_movie(clean_ratings(spark, root), with_lists=False).select("title_normalized", first_genre(F.col("lm_genre")).alias("genre"))
    films = non_null_vectors(spark, root).join(titles, "movie_link").withColumn("title_normalized", title_key_plain(F.col("title")))
    films = materialise(films.join(genres, "title_normalized", "left").select("movie_link", "embedding", "genre"))
    predicted = predict_labels(materialise(split_labelled(films, "movie_link", "genre")), "genre", "embedding", "predicted_genre")
    out = output_dir(spark, "film_genres", out_dir)
    predicted = write_parquet(predicted.select("movie_link", "part", "genre", "predicted_genre"), f"{out}/predictions")
    predicted.select("movie_link", F.coalesce("genre", "predicted_genre").alias("genre")).write.mode("overwrite").parquet(f"{out}/genres")
    return predicted


#: What credits and reviews say about a film.
SCORE_FEATURES = ["af_rating", "af_votes", "af_year", "af_actor_count", "rt_avg_review_score", "rt_review_count", "rt_top_critic_count"]


def predict_audience_score(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Learn how audiences rate films from credits, reviews and synopses, score all films and report the error."""
    out = output_dir(spark, "audience_scores", out_dir)
    merged = materialise(merged_catalog(spark, root, with_lists=False).where("has_details or has_credits"))
    figures = merged.groupBy("title_normalized").agg(F.max("lm_avg_rating").alias("audience_score"), *[F.avg(c).alias(c) for c in SCORE_FEATURES])
    synopses = merged.select("title_normalized", "movie_link").distinct().join(non_null_vectors(spark, root), "movie_link")
    films = figures.join(emb.vector_mean(synopses, ["title_normalized"], "embedding", "synopsis").drop("n"), "title_normalized", "left")
    films = materialise(split_labelled(materialise(films), "title_normalized", "audience_score"))
    scored = predict_scores(films, "audience_score", SCORE_FEATURES, "synopsis", "predicted_score")
    scored = write_parquet(scored.select("title_normalized", "part", "audience_score", "predicted_score"), f"{out}/films")
    score_error(scored, "audience_score", "predicted_score").write.mode("overwrite").json(f"{out}/error")
    return scored


def _tag_counts(spark: SparkSession, root: str) -> DataFrame:
    return genre_points(spark, root).groupBy("cluster", "genre").agg(F.count(F.lit(1)).alias("count"))


def cluster_genre_share(spark: SparkSession, root: str) -> DataFrame:
    c = _tag_counts(spark, root)
    return c.select("cluster", "genre", "count", (100.0 * F.col("count") / F.sum("count").over(Window.partitionBy("cluster"))).alias("pct"))


def genre_cluster_share(spark: SparkSession, root: str) -> DataFrame:
    c = _tag_counts(spark, root)
    return c.select("genre", "cluster", "count", (100.0 * F.col("count") / F.sum("count").over(Window.partitionBy("genre"))).alias("pct"))


def share_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Cluster-by-genre share matrix, one column per genre, gaps filled with zero."""
    shares = cluster_genre_share(spark, root)
    return shares.groupBy("cluster").pivot("genre").agg(F.first("pct")).fillna(0.0).orderBy("cluster")


# ---- encoding ----------------------------------------------------------------------------

def mean_pool_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Synopsis vectors as the mean of hashed token vectors (blank synopses filled first)."""
    details = cleaning.clean_details(load(spark, root, "movie_details")).select("movie_link", "description").distinct()
    texts = details.select("movie_link", fill_blank(F.col("description")).alias("text"))
    return emb.mean_pool_tokens(texts, "movie_link", "text")


def embed_catalog(spark: SparkSession, root: str, out_dir: str | None = None, encoder: Encoder | None = None) -> DataFrame:
    """Encode each film's synopsis and store the vector with the film's metadata.

    A film with several details rows takes the first of them by title, year and synopsis.
    ``encoder`` turns a list of texts into vectors; without one, hashed token vectors are averaged.
    """
    details = cleaning.clean_details(load(spark, root, "movie_details"))
    film = F.min(F.struct("title", "release_year", fill_blank(F.col("description")).alias("description"))).alias("film")
    texts = details.groupBy("movie_link").agg(film).select("movie_link", "film.*")
    if encoder:
        encoded = encode_texts(texts, encoder)
    else:
        encoded = texts.join(emb.mean_pool_tokens(texts, "movie_link", "description"), "movie_link", "left")
    out = encoded.select("movie_link", "title", "release_year", "description", "embedding")
    return write_parquet(out, f"{output_dir(spark, 'catalog_vectors', out_dir)}/vectors")


def letter_counts(texts: list[str]) -> list[list[float]]:
    """A plain encoder: how often each letter a to z occurs, whatever its case, and the text's length."""
    return [[*(float(text.count(a) + text.count(a.upper())) for a in "abcdefghijklmnopqrstuvwxyz"), float(len(text))] for text in texts]


def encode_synopses(spark: SparkSession, root: str, out_dir: str | None = None, encoder: Encoder = letter_counts) -> DataFrame:
    """Encode the synopsis of every cleaned details row with ``encoder`` and store rows and vectors together."""
    details = cleaning.clean_details(load(spark, root, "movie_details")).select("movie_link", "title", "description", "release_year")
    encoded = encode_texts(cleaning.fill_blank_text(details), encoder)
    return write_parquet(encoded, f"{output_dir(spark, 'synopsis_vectors', out_dir)}/vectors")


def parquet_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Films with their vectors written as Parquet and read back."""
    return write_parquet(vectors(spark, root), f"{output_dir(spark, 'vectors_copy', out_dir)}/movie_vectors")
