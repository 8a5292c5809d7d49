"""The film co-actor graph and community scoring.

Edges are ``(src, dst, weight)`` with ``src <= dst``; a row with ``src == dst`` is a loop.
Nodes are the endpoints.  Partitions are ``(node, community)`` tables.  Every operator is a
join/aggregate plan; iterative ones (components, label extension) run synchronous rounds,
read back one convergence scalar per round and cut their lineage with a reliable
checkpoint every few rounds, so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.order import DEFAULT_SEED, seeded_hash
from cinelake.operators.common import materialise, numbered, with_scalars
from cinelake.operators.components import component_roots, spanning_edges
from cinelake.operators.pairs import paired_items




# ---- construction -----------------------------------------------------------------------

def cooccurrence_graph(credits: DataFrame, actor: str = "actor", film: str = "film") -> DataFrame:
    """Films linked by shared actors; weight = sum over actors of c(a, f) * c(a, g).

    An actor credited c times on one film adds a loop of weight c (c - 1) / 2.  Rows with a
    null or empty actor or film are skipped; names are compared exactly.
    """
    valid = credits.where(
        F.col(actor).isNotNull() & (F.col(actor) != "") & F.col(film).isNotNull() & (F.col(film) != "")
    )
    counts = valid.groupBy(F.col(actor).alias("a"), F.col(film).alias("f")).agg(F.count(F.lit(1)).alias("c"))
    counts = materialise(counts)
    pairs = paired_items(counts, "a", "f", "c").select(F.col("item_a").alias("src"), F.col("item_b").alias("dst"), F.col("total").alias("weight"))
    loops = counts.groupBy(F.col("f").alias("src")).agg(F.sum(F.col("c") * (F.col("c") - 1) / 2).cast("bigint").alias("weight"))
    loops = loops.select("src", F.col("src").alias("dst"), "weight")
    return pairs.select("src", "dst", F.col("weight").cast("bigint").alias("weight")).unionByName(loops).where(F.col("weight") >= 1)


def incident(edges: DataFrame) -> DataFrame:
    """Each edge once per endpoint as ``(node, other, weight)``; a loop appears once."""
    fwd = edges.select(F.col("src").alias("node"), F.col("dst").alias("other"), "weight")
    bwd = edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("node"), F.col("src").alias("other"), "weight")
    return fwd.unionByName(bwd)


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()


def node_degrees(edges: DataFrame) -> DataFrame:
    """Neighbour count and weight sum per node, a loop counted once, from one pass over the edges."""
    ends = F.when(F.col("src") != F.col("dst"), F.array("src", "dst")).otherwise(F.array("src"))
    return edges.select(F.explode(ends).alias("node"), "weight").groupBy("node").agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").cast("bigint").alias("weighted_degree")
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: nodes, edges, density = edges / (n (n - 1) / 2) and total weight.

    One pass over the edges sums them by node, each at its ``src``, so they need not be stored.
    """
    ends = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"), "weight")
    first = F.col("end") == 0
    per_node = ends.groupBy("node").agg(F.count_if(first).alias("edges"), F.sum(F.when(first, F.col("weight"))).alias("weight"))
    totals = per_node.agg(
        F.count(F.lit(1)).alias("nodes"), F.coalesce(F.sum("edges"), F.lit(0)).alias("edges"), F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total_weight")
    )
    return totals.select(
        F.col("nodes").cast("bigint"),
        F.col("edges").cast("bigint"),
        F.try_divide(F.col("edges").cast("double"), F.col("nodes") * (F.col("nodes") - 1) / 2.0).alias("density"),
        "total_weight",
    )


# ---- components -------------------------------------------------------------------------

def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)``: every node labelled by the smallest node name in its component.

    Loops are ignored.  ``nodes`` adds nodes that have no edge (they label themselves).
    """
    base = nodes_of(edges) if nodes is None else nodes_of(edges).unionByName(nodes.select("node")).distinct()
    return materialise(base.join(component_roots(spanning_edges(edges)), "node", "left").select("node", F.coalesce("root", "node").alias("component")))


def component_partition(edges: DataFrame) -> DataFrame:
    """Connected components as a ``(node, community)`` partition."""
    return connected_components(edges).select("node", F.col("component").alias("community"))


def largest_component(edges: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """Edges (loops included) of the component with most nodes; ties go to the smallest name."""
    members = largest_members(connected_components(edges) if components is None else components)
    return edges.join(members.select(F.col("node").alias("src")).hint("shuffle_hash"), "src", "left_semi")


def largest_members(components: DataFrame) -> DataFrame:
    """The nodes of the component with most nodes; ties go to the smallest name."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    best = sizes.orderBy(F.desc("size"), F.asc("component")).limit(1).select("component")
    return components.join(F.broadcast(best), "component", "left_semi").select("node")


def induced_sample(edges: DataFrame, max_nodes: int = 1000, seed: int = DEFAULT_SEED, nodes: DataFrame | None = None) -> DataFrame:
    """Up to ``max_nodes`` nodes in seeded order with the edges among them.

    ``nodes`` names the nodes to choose from, by default all ends of edges.

    One row per sampled node (dst and weight null) and one per edge with both ends sampled.
    The sample is a global top-n (each partition keeps its best n before one small merge),
    so it never gathers the node table in one task.
    """
    nodes = nodes_of(edges) if nodes is None else nodes.select("node")
    sampled = F.broadcast(materialise(nodes.orderBy(seeded_hash(seed, "node"), F.col("node")).limit(max_nodes)))
    kept = edges.join(sampled.select(F.col("node").alias("src")), "src", "left_semi").join(
        sampled.select(F.col("node").alias("dst")), "dst", "left_semi"
    )
    node_rows = sampled.select(F.col("node").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(None).cast("bigint").alias("weight"))
    return node_rows.unionByName(kept.select("src", "dst", "weight"))


def sample_edges(sample: DataFrame) -> DataFrame:
    return sample.where(F.col("dst").isNotNull())


def sample_nodes(sample: DataFrame) -> DataFrame:
    return sample.where(F.col("dst").isNull()).select(F.col("src").alias("node"))


# ---- partitions -------------------------------------------------------------------------

def strengths(edges: DataFrame) -> DataFrame:
    """Node strength for modularity: incident weights, a loop adding twice its weight."""
    fwd = edges.select(F.col("src").alias("node"), "weight")
    bwd = edges.select(F.col("dst").alias("node"), "weight")
    return fwd.unionByName(bwd).groupBy("node").agg(F.sum("weight").cast("double").alias("k"))


def modularity(edges: DataFrame, partition: DataFrame) -> DataFrame:
    """One row: ``Q = sum_c (L_c / W - (D_c / 2W)^2)`` over the partition's communities.

    Edges move once, to the labels of their ``src``, and are not sorted; what moves on to the
    labels of ``dst`` is each community's weight towards a node.
    """
    lab = partition.select("node", "community")
    w = edges.agg(F.sum("weight").cast("double").alias("W"))
    towards = (
        edges.join(lab.select(F.col("node").alias("src"), F.col("community").alias("cs")).hint("shuffle_hash"), "src")
        .groupBy("cs", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    inside = (
        towards.join(lab.select(F.col("node").alias("dst"), F.col("community").alias("cd")), "dst")
        .where(F.col("cs") == F.col("cd"))
        .groupBy(F.col("cs").alias("community"))
        .agg(F.sum("weight").cast("double").alias("L"))
    )
    degree = strengths(edges).join(lab, "node").groupBy("community").agg(F.sum("k").alias("D"))
    per = degree.join(inside, "community", "left").select("community", F.coalesce("L", F.lit(0.0)).alias("L"), "D")
    scored = with_scalars(per, w).select((F.col("L") / F.col("W") - F.pow(F.col("D") / (2.0 * F.col("W")), 2)).alias("q"))
    return scored.agg(F.coalesce(F.sum("q"), F.lit(0.0)).alias("modularity"))


def community_sizes(partition: DataFrame) -> DataFrame:
    return partition.groupBy("community").agg(F.count(F.lit(1)).alias("size"))


def community_stats(edges: DataFrame, partition: DataFrame, top_sizes: int = 20) -> DataFrame:
    """One row: count, modularity, largest, smallest, mean and median size, top sizes."""
    sizes = community_sizes(partition)
    stats = sizes.agg(
        F.count(F.lit(1)).cast("bigint").alias("num_communities"),
        F.max("size").cast("bigint").alias("largest_community"),
        F.min("size").cast("bigint").alias("smallest_community"),
        F.avg("size").alias("average_community_size"),
        F.median("size").cast("double").alias("median_community_size"),
    )
    top = sizes.orderBy(F.desc("size")).limit(top_sizes).agg(
        F.reverse(F.array_sort(F.collect_list(F.col("size").cast("bigint")))).alias("community_size_distribution")
    )
    q = modularity(edges, partition)
    return with_scalars(with_scalars(stats, q), top).select(
        "num_communities", "modularity", "largest_community", "smallest_community", "average_community_size",
        "median_community_size", "community_size_distribution",
    )


def top_nodes_per_community(
    edges: DataFrame, partition: DataFrame, top_n: int = 5, min_community_size: int = 5, degrees: DataFrame | None = None
) -> DataFrame:
    """Per community of at least ``min_community_size`` nodes, the top nodes by weighted degree."""
    deg = node_degrees(edges) if degrees is None else degrees
    sizes = community_sizes(partition).where(F.col("size") >= min_community_size)
    members = partition.join(sizes, "community", "left_semi").join(deg, "node")
    w = Window.partitionBy("community").orderBy(F.desc("weighted_degree"), F.asc("node"))
    return members.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top_n).select(
        "community", "rank", F.col("node").alias("movie"), "degree", "weighted_degree"
    )


def extend_labels(edges: DataFrame, partial: DataFrame) -> DataFrame:
    """Label every node: unlabelled nodes join the neighbouring community they have most
    weight to (ties by label), in synchronous rounds until no more are reached; the rest get
    one new label per remaining component (``new:<smallest node>``).

    A node without a label has no neighbour that was labelled before the last round, so only
    the latest labels vote, and only on nodes that lack one.  The links meet the smaller of
    these two tables first, which leaves few of them to move."""
    links = incident(edges.where(F.col("src") != F.col("dst")))
    latest = materialise(partial.select("node", F.col("community").cast("string").alias("community")))
    labels = materialise(nodes_of(edges).join(latest, "node", "left"))
    latest = latest.where(F.col("community").isNotNull())
    missing = None
    while True:
        missing = materialise(labels.where(F.col("community").isNull()).select("node"), replaces=missing)
        unlabelled = missing.count()
        if not unlabelled:
            break
        voters = latest.select(F.col("node").alias("other"), F.col("community").alias("c"))
        if latest.count() < unlabelled:
            near = links.join(voters, "other").join(missing, "node", "left_semi")
        else:
            near = links.join(missing, "node", "left_semi").join(voters, "other")
        votes = near.groupBy("node", "c").agg(F.sum("weight").alias("w"))
        w = Window.partitionBy("node").orderBy(F.desc("w"), F.asc("c"))
        best = votes.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select("node", F.col("c").alias("new_c"))
        updated = labels.join(best, "node", "left").select(
            "node", F.coalesce(F.col("community"), F.col("new_c")).alias("community"),
            (F.col("community").isNull() & F.col("new_c").isNotNull()).alias("changed"),
        )
        labels = materialise(updated, replaces=labels)
        latest = materialise(labels.where(F.col("changed")).select("node", "community"), replaces=latest)
        if latest.isEmpty():
            break
    rest_edges = edges.join(missing.select(F.col("node").alias("src")), "src", "left_semi").join(
        missing.select(F.col("node").alias("dst")), "dst", "left_semi"
    )
    rest = missing.join(connected_components(rest_edges), "node", "left").select(
        "node", F.concat(F.lit("new:"), F.coalesce("component", F.col("node"))).alias("community")
    )
    return labels.where(F.col("community").isNotNull()).select("node", "community").unionByName(rest)


def length_digit_partition(edges: DataFrame) -> DataFrame:
    """A fixed stand-in partition: the last decimal digit of each node name's length."""
    return materialise(nodes_of(edges).select("node", (F.length("node") % 10).cast("bigint").alias("community")))


# ---- significance -----------------------------------------------------------------------

def null_model_edges(edges: DataFrame, num_models: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random baseline graphs ``(model, src, dst, weight)`` on the same nodes.

    Each node pair is present with probability close to the graph's density: a model draws
    ``round(-P ln(1 - p))`` hashed pairs (P node pairs, p density) and keeps distinct ones,
    so no pair enumeration is needed; a complete graph gives complete graphs.  Weights are
    drawn with replacement from the real edge weights.  Loops and the weights' join are plain equi-joins on dense indexes.
    """
    spark = edges.sparkSession
    nodes = numbered(nodes_of(edges), "node", "idx")
    real = edges.where(F.col("src") != F.col("dst"))
    weights = numbered(real.select(F.concat_ws("\u0001", "src", "dst").alias("key"), "weight"), "key", "widx")
    counts = with_scalars(nodes.agg(F.count(F.lit(1)).alias("n")), real.agg(F.count(F.lit(1)).alias("m"))).first()
    n, m = int(counts["n"]), int(counts["m"])
    pairs = n * (n - 1) / 2
    if n < 2 or m == 0:
        return spark.createDataFrame([], "model bigint, src string, dst string, weight bigint")
    p = m / pairs
    draws = int(round(pairs if p >= 1 else -pairs * math.log(1.0 - p)))
    d = spark.range(0, num_models * draws).select(
        (F.col("id") / draws).cast("bigint").alias("model"), F.col("id").alias("t")
    )
    def h(tag: str):
        return F.abs(F.xxhash64(F.lit(seed), F.col("model"), F.col("t"), F.lit(tag)))

    if p >= 1:
        every = spark.range(0, num_models * n).select((F.col("id") / n).cast("bigint").alias("model"), (F.col("id") % n).alias("ia"))
        every = every.where(F.col("ia") < n - 1).withColumn("ib", F.explode(F.sequence(F.col("ia") + 1, F.lit(n - 1).cast("bigint"))))
        d = every.withColumn("t", F.col("ia") * n + F.col("ib"))
    else:
        d = d.select("model", "t", (h("a") % n).alias("ia"), (h("b") % n).alias("ib"))
    d = d.select("model", "t", "ia", "ib", (h("w") % m).alias("widx")).where(F.col("ia") != F.col("ib"))
    d = d.select("model", F.least("ia", "ib").alias("i"), F.greatest("ia", "ib").alias("j"), "t", "widx")
    first = d.groupBy("model", "i", "j").agg(F.min_by("widx", "t").alias("widx"))
    na = nodes.select(F.col("idx").alias("i"), F.col("node").alias("na"))
    nb = nodes.select(F.col("idx").alias("j"), F.col("node").alias("nb"))
    out = first.join(na, "i").join(nb, "j").join(weights.select("widx", "weight"), "widx")
    return out.select(
        "model", F.least("na", "nb").alias("src"), F.greatest("na", "nb").alias("dst"), F.col("weight").cast("bigint")
    )


def modularity_by_model(model_edges: DataFrame, partition: DataFrame) -> DataFrame:
    """``(model, modularity)`` of one fixed partition scored on every baseline graph."""
    lab = partition.select("node", "community")
    w = model_edges.groupBy("model").agg(F.sum("weight").cast("double").alias("W"))
    inside = (
        model_edges.join(lab.select(F.col("node").alias("src"), F.col("community").alias("cs")), "src")
        .join(lab.select(F.col("node").alias("dst"), F.col("community").alias("cd")), "dst")
        .where(F.col("cs") == F.col("cd"))
        .groupBy("model", F.col("cs").alias("community"))
        .agg(F.sum("weight").cast("double").alias("L"))
    )
    k = model_edges.select("model", F.col("src").alias("node"), "weight").unionByName(
        model_edges.select("model", F.col("dst").alias("node"), "weight")
    )
    degree = k.join(lab, "node").groupBy("model", "community").agg(F.sum("weight").cast("double").alias("D"))
    per = degree.join(inside, ["model", "community"], "left").join(w, "model")
    q = per.select("model", (F.coalesce("L", F.lit(0.0)) / F.col("W") - F.pow(F.col("D") / (2.0 * F.col("W")), 2)).alias("q"))
    return q.groupBy("model").agg(F.sum("q").alias("modularity"))


def null_modularity(model_scores: DataFrame, method: str) -> DataFrame:
    """Count, mean, population std, min, max and all values of the baseline modularities."""
    return model_scores.agg(
        F.count(F.lit(1)).cast("bigint").alias("num_models"),
        F.coalesce(F.avg("modularity"), F.lit(0.0)).alias("mean_modularity"),
        F.coalesce(F.stddev_pop("modularity"), F.lit(0.0)).alias("std_modularity"),
        F.coalesce(F.min("modularity"), F.lit(0.0)).alias("min_modularity"),
        F.coalesce(F.max("modularity"), F.lit(0.0)).alias("max_modularity"),
        F.array_sort(F.collect_list("modularity")).alias("all_modularities"),
    ).select(F.lit(method).alias("method"), "*")


def method_comparison(stats: DataFrame, nulls: DataFrame) -> DataFrame:
    """Per method: communities, modularity, largest size and z-score against its baseline."""
    return stats.join(nulls, "method", "left").select(
        "method", "num_communities", "modularity", "largest_community",
        "mean_modularity", "std_modularity",
        F.when(F.col("std_modularity") > 0, (F.col("modularity") - F.col("mean_modularity")) / F.col("std_modularity")).alias("z_score"),
    )


def significance(
    edges: DataFrame, partitions: dict[str, DataFrame], num_models: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Per method: statistics of its partition, its modularity on the baselines and z-score."""
    models = materialise(null_model_edges(edges, num_models, seed))
    stats = None
    nulls = None
    for method, labels in partitions.items():
        s = community_stats(edges, labels).select(F.lit(method).alias("method"), "*")
        nm = null_modularity(modularity_by_model(models, labels), method)
        stats = s if stats is None else stats.unionByName(s)
        nulls = nm if nulls is None else nulls.unionByName(nm)
    return method_comparison(stats, nulls)


def community_report(edges: DataFrame, partition: DataFrame, top_n: int = 5) -> DataFrame:
    """One row per community: size, its top films by weighted degree, and the partition's
    overall community count and modularity."""
    sizes = community_sizes(partition)
    top = top_nodes_per_community(edges, partition, top_n, 1)
    films = top.groupBy("community").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "movie"))), lambda x: x["movie"]).alias("top_movies")
    )
    overall = community_stats(edges, partition).select("num_communities", "modularity")
    return with_scalars(sizes.join(films, "community", "left"), overall).select(
        F.col("community").cast("string").alias("community"), F.col("size").cast("bigint").alias("size"), "top_movies",
        "num_communities", "modularity",
    )


REPORT_SCHEMA = T.StructType([
    T.StructField("method", T.StringType()),
    T.StructField("num_communities", T.LongType()),
    T.StructField("modularity", T.DoubleType()),
    T.StructField("largest_community", T.LongType()),
    T.StructField("top_movies", T.ArrayType(T.StructType([
        T.StructField("community", T.StringType()),
        T.StructField("movie", T.StringType()),
        T.StructField("degree", T.LongType()),
        T.StructField("weighted_degree", T.LongType()),
    ]))),
])


def method_reports(
    edges: DataFrame, partitions: dict[str, DataFrame], top_n: int = 5, min_community_size: int = 5
) -> DataFrame:
    """One nested document per method: statistics fields and the list of top films
    (ordered by community, then rank)."""
    deg = node_degrees(edges)
    out = None
    for method, labels in partitions.items():
        labels = labels.select("node", F.col("community").cast("string").alias("community"))
        stats = community_stats(edges, labels).select("num_communities", "modularity", "largest_community")
        top = top_nodes_per_community(edges, labels, top_n, min_community_size, degrees=deg)
        films = top.agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("community", "rank", "movie", "degree", "weighted_degree"))),
                lambda x: F.struct(
                    x["community"].alias("community"), x["movie"].alias("movie"), x["degree"].alias("degree"),
                    x["weighted_degree"].alias("weighted_degree"),
                ),
            ).alias("top_movies")
        )
        row = with_scalars(stats, films).select(F.lit(method).alias("method"), "*")
        out = row if out is None else out.unionByName(row)
    return out
