"""Clustering of verified duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from sirenlog.llm.tasks import map_partitions_in_arrow, materialize_and_clean_shuffles
from sirenlog.operators.graphs import connected_components
from sirenlog.operators.joins import lookup_join


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges `left[i]`-`right[i]`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_edges(batches):
    """Reduce the edges of each batch to node-to-root edges with the same connectivity."""
    for batch in batches:
        endpoints = np.concatenate(
            [batch["node"].to_numpy(), batch["other"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), *np.split(node_indices, 2))]
        yield nodes[nodes != roots], roots[nodes != roots]


def with_component_leader(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a `leader` column with the minimum `first` in each node's connected component.

    `nodes_df` must be materialised and have one row per `node`. `edges_df` has the columns `node`
    and `other`.
    """
    components_df = connected_components(
        map_partitions_in_arrow(edges_df, _contract_edges, "node long, other long")
    )
    linked_df = materialize_and_clean_shuffles(
        nodes_df.select("node", "first").join(components_df, "node")
    )
    leaders_df = linked_df.groupBy("component").agg(F.min("first").alias("leader"))
    node_leaders_df = lookup_join(linked_df, leaders_df, ["component"], "inner").select(
        "node", "leader"
    )
    return nodes_df.join(node_leaders_df, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
