"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starloom.operators.joins import lookup_join
from starloom.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that ``edges`` (columns ``a`` and ``b``) connects to another node.

    Each step rehashes the nodes and merges every node into the one with the lowest hash among itself and its
    neighbours. The graph shrinks by a constant factor each time, so even a long chain takes a logarithmic number of
    progressively cheaper steps. The first step orders by node id instead, which immediately contracts a star centred
    on its smallest node. Adjacency lists are never collected, and each step is materialized to truncate lineage.
    """
    edges = _materialize_edges(edges)
    merges = []
    while not edges.isEmpty():
        merges.append(
            materialize(_choose_merge_targets(edges, step=len(merges)), "leaders")
        )
        edges = _materialize_edges(
            _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        )
    if not merges:
        return edges.toDF("node", "component")
    labels = merges.pop()
    for previous_labels in reversed(merges):
        labels = _relabel(previous_labels, "component", labels)
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct(), "links")


def _choose_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        priority = xxhash64(lit(step), node_col) if step else lit(0)
        return struct(priority.alias("draw"), col(node_col).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _relabel(rows: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(rows, labels.toDF(node_col, "_label"), node_col)
    return labelled.withColumn(node_col, coalesce("_label", node_col)).select(
        *rows.columns
    )
