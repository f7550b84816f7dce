"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.operators.joins import join_dimension
from tidebook.sources.scratch import checkpoint, checkpoint_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a `component`, identified by one of its nodes.

    Each iteration relabels every node to the minimum of its neighbourhood under a pseudo-random order. This shrinks the
    graph by a constant factor, so chains converge in a logarithmic number of iterations. Self-loops are ignored.
    """
    mappings: list[DataFrame] = []
    # Parquet gives accurate size statistics, whereas a checkpoint would compound the estimates of earlier iterations.
    while not (
        edges := checkpoint_as_parquet(_normalize_edges(edges), "edges")
    ).isEmpty():
        mappings.append(checkpoint(_pick_min_neighbours(edges, seed=len(mappings))))
        edges = relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
    labels = mappings.pop() if mappings else edges.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their `component` from `labels`, leaving unmatched nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    return (
        join_dimension(df, lookup, [column])
        .withColumn(column, F.coalesce("_name", column))
        .select(*df.columns)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _pick_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(node, F.lit(seed))

    min_endpoint = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("first", hash_node("first")).alias("component")
    )
