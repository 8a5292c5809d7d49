"""Co-actor graph jobs: build the film graph from credits, detect and score communities.

The edge table is built once per job by blocks of films and, for jobs that read it more
than once, written out, so every round re-reads a table instead of recomputing the
credits plan.  The Spark driver only sequences rounds and reads
convergence scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.order import DEFAULT_SEED
from cinelake.operators import betweenness, centrality, graph, louvain as louvain_op, spectral
from cinelake.plans.common import cut_lineage, load, output_dir, write_parquet

PACKAGE = __name__.rsplit(".", 1)[0]

SAMPLE_NODES = 1000
NUM_COMMUNITIES = 10
TOP_N = 5
MIN_REPORTED_SIZE = 100
NUM_NULL_MODELS = 10


def edges(spark: SparkSession, root: str) -> DataFrame:
    """The weighted co-actor edge table of a source folder (lazy)."""
    return graph.cooccurrence_graph(load(spark, root, "credits").select("actor", "film"))


def materialised_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edge table cut from its lineage, for jobs that read it many times."""
    return cut_lineage(edges(spark, root))


def cooccurrence_graph(spark: SparkSession, root: str) -> DataFrame:
    return edges(spark, root)


def node_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.node_degrees(edges(spark, root))


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    return graph.graph_summary(edges(spark, root)).select("nodes", "edges", "density")


def build_actor_graph(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write ``edges`` and ``nodes`` (with degrees) tables and return the size report."""
    out = output_dir(spark, "actor_graph", out_dir)
    written = write_parquet(edges(spark, root), f"{out}/edges")
    write_parquet(graph.node_degrees(written), f"{out}/nodes")
    return graph.graph_summary(written)


def central_films(spark: SparkSession, root: str) -> DataFrame:
    """Every film of the graph with its weighted PageRank: a link from a central film counts more."""
    return centrality.pagerank(materialised_edges(spark, root)).select(F.col("node").alias("movie"), "score")


def largest_component(spark: SparkSession, root: str) -> DataFrame:
    return graph.largest_component(materialised_edges(spark, root))


def _component_sample(full: DataFrame) -> DataFrame:
    """Seeded nodes of the largest component with the edges among them."""
    members = graph.largest_members(graph.connected_components(full))
    return graph.induced_sample(full, SAMPLE_NODES, DEFAULT_SEED, nodes=members)


def _sample(spark: SparkSession, root: str) -> DataFrame:
    return _component_sample(materialised_edges(spark, root))


def induced_sample(spark: SparkSession, root: str) -> DataFrame:
    return _sample(spark, root)


def edge_betweenness(spark: SparkSession, root: str) -> DataFrame:
    return betweenness.edge_betweenness(graph.sample_edges(cut_lineage(_sample(spark, root))))


def _split_sample(full: DataFrame) -> DataFrame:
    """Girvan-Newman on a sample of the largest component, then every other node labelled by extension."""
    sample = cut_lineage(_component_sample(full))
    labels, _ = betweenness.girvan_newman(graph.sample_edges(sample), graph.sample_nodes(sample), num_communities=NUM_COMMUNITIES)
    return graph.extend_labels(full, labels)


def girvan_newman(spark: SparkSession, root: str) -> DataFrame:
    """Communities of the whole graph, grown from about ten that edge removal finds in a sample."""
    return _split_sample(materialised_edges(spark, root))


def extend_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the seeded sample's components extended to the whole graph."""
    full = materialised_edges(spark, root)
    sample = cut_lineage(_component_sample(full))
    partial = graph.connected_components(graph.sample_edges(sample), nodes=graph.sample_nodes(sample)).select(
        "node", F.col("component").alias("community")
    )
    return graph.extend_labels(full, partial)


def louvain(spark: SparkSession, root: str) -> DataFrame:
    return louvain_op.louvain(materialised_edges(spark, root), seed=DEFAULT_SEED)


def fast_spectral(spark: SparkSession, root: str) -> DataFrame:
    return spectral.fast_spectral(materialised_edges(spark, root), NUM_COMMUNITIES, seed=DEFAULT_SEED)


def spectral_clustering(spark: SparkSession, root: str) -> DataFrame:
    return spectral.spectral_clustering(materialised_edges(spark, root), NUM_COMMUNITIES, seed=DEFAULT_SEED)


# ---- scoring a fixed partition ----------------------------------------------------------

def modularity(spark: SparkSession, root: str) -> DataFrame:
    e = materialised_edges(spark, root)
    return graph.modularity(e, graph.length_digit_partition(e))


def community_stats(spark: SparkSession, root: str) -> DataFrame:
    e = materialised_edges(spark, root)
    return graph.community_stats(e, graph.length_digit_partition(e))


def top_nodes_per_community(spark: SparkSession, root: str) -> DataFrame:
    e = materialised_edges(spark, root)
    return graph.top_nodes_per_community(e, graph.length_digit_partition(e), TOP_N, MIN_REPORTED_SIZE)


def louvain_communities(spark: SparkSession, root: str) -> DataFrame:
    """Louvain communities with their sizes, the overall statistics and top films."""
    e = materialised_edges(spark, root)
    labels = cut_lineage(louvain_op.louvain(e, seed=DEFAULT_SEED))
    return graph.community_report(e, labels, TOP_N)


def null_model_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.null_model_edges(materialised_edges(spark, root), NUM_NULL_MODELS, DEFAULT_SEED)


def null_modularity(spark: SparkSession, root: str) -> DataFrame:
    """The fixed length-digit partition scored on every random baseline."""
    e = materialised_edges(spark, root)
    models = cut_lineage(graph.null_model_edges(e, NUM_NULL_MODELS, DEFAULT_SEED))
    return graph.null_modularity(graph.modularity_by_model(models, graph.length_digit_partition(e)), "length_digit")


def _methods(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    e = materialised_edges(spark, root)
    return e, {
        "girvan_newman": cut_lineage(_split_sample(e)),
        "louvain": cut_lineage(louvain_op.louvain(e, seed=DEFAULT_SEED)),
        "fast_spectral": cut_lineage(spectral.fast_spectral(e, NUM_COMMUNITIES, seed=DEFAULT_SEED)),
    }


def community_significance(spark: SparkSession, root: str) -> DataFrame:
    """Louvain's partition against ten random baselines: mean, spread and z-score."""
    e = materialised_edges(spark, root)
    labels = cut_lineage(louvain_op.louvain(e, seed=DEFAULT_SEED))
    return graph.significance(e, {"louvain": labels}, NUM_NULL_MODELS, DEFAULT_SEED)


def method_comparison(spark: SparkSession, root: str) -> DataFrame:
    e, methods = _methods(spark, root)
    return graph.significance(e, methods, NUM_NULL_MODELS, DEFAULT_SEED)


def json_report_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Component statistics and top films written as JSON documents and read back."""
    out = output_dir(spark, "community_report", out_dir)
    e = materialised_edges(spark, root)
    reports = graph.method_reports(e, {"components": graph.component_partition(e)}, top_n=TOP_N, min_community_size=5)
    reports.write.mode("overwrite").json(f"{out}/reports")
    return spark.read.schema(graph.REPORT_SCHEMA).json(f"{out}/reports")
