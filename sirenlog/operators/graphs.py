"""Algorithms on undirected graphs, represented as edge lists with columns `node` and `other`.

Loops run to convergence with no iteration limit, and each iteration is checkpointed to shared
storage. Neighbours are only aggregated or joined, so a hub's edges are never collected in one task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint, checkpoint_to_parquet

# Limits on the shortcut edges that speed up `compute_hops_from_leader`. They keep the number of
# shortcuts linear in the node count and stop them from doubling indefinitely around a cycle.
_MAX_SHORTCUTS_PER_NODE = 8
_MAX_SHORTCUT_HOPS = 1 << 20


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and remove self-loops."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by one of its members.

    Each iteration merges every node into the lowest-ranked node within two hops, using a new random
    ranking, and continues on the contracted graph (Łącki, Mirrokni and Włodarczyk,
    "Connected Components at Scale via Local Contractions", 2018). Stars and cliques take one
    iteration, and a path of n nodes takes about log n.
    """
    remaining = checkpoint(simplify_edges(edges))
    merges: list[DataFrame] = []
    while not remaining.isEmpty():
        mapping = checkpoint(_find_two_hop_minimum(remaining, seed=len(merges)))
        merges.append(mapping)
        remaining = checkpoint_to_parquet(
            simplify_edges(
                _relabel_endpoint(_relabel_endpoint(remaining, mapping), mapping)
            )
        )
    if not merges:
        return remaining.select("node", col("other").alias("component"))
    return reduce(_compose_merges, reversed(merges))


def _find_two_hop_minimum(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("label")
        )

    directed_edges = symmetrize_edges(edges)
    one_hop_min = directed_edges.groupBy("node").agg(
        F.min(least(rank_node("node"), rank_node("other"))).alias("first")
    )
    return (
        lookup_join(directed_edges, one_hop_min, ["node"])
        .groupBy(col("other").alias("node"))
        .agg(F.min("first")["label"].alias("component"))
    )


def _relabel_endpoint(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel the `node` endpoint and reverse the edge, so a second call relabels the other one."""
    joined = lookup_join(edges, mapping, ["node"])
    return joined.select(col("other").alias("node"), col("component").alias("other"))


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    composed = with_component(
        earlier.withColumnRenamed("component", "via"), "via", later
    )
    return composed.drop("via")


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `component` of each node in `node_col`; an isolated node is its own component."""
    labelled = lookup_join(
        df, components.withColumnRenamed("node", node_col), [node_col]
    )
    return labelled.withColumn("component", coalesce("component", node_col))


def compute_hops_from_leader(edges: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each `node` with its component's `leader` and the shortest distance to it in `hops`.

    Each row of `candidates` holds a `node` and its proposed `leader` value; the minimum wins. Each
    iteration propagates the best leader and distance one step further, until convergence. Steps
    follow the edges as well as shortcuts that double in length each iteration, so a path of n nodes
    takes about log n iterations. Every shortcut is an actual walk, so the result is unaffected.
    """
    shortcuts = [symmetrize_edges(edges).withColumn("length", lit(1))]
    distances = candidates.select("node", "leader", lit(0).alias("hops"))
    state = struct("leader", "hops")
    while True:
        messages = lookup_join(
            reduce(DataFrame.union, shortcuts), distances, ["node"], "inner"
        ).select(
            col("other").alias("node"),
            "leader",
            (col("hops") + col("length")).alias("hops"),
        )
        updated = checkpoint_to_parquet(
            distances.withColumn("before", state)
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min(state).alias("best"), F.min("before").alias("before"))
        )
        distances = updated.select("node", "best.*")
        if updated.filter(~col("best").eqNullSafe(col("before"))).isEmpty():
            return distances
        if not shortcuts[-1].isEmpty():
            shortcuts.append(checkpoint_to_parquet(_double_shortcuts(shortcuts[-1])))


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Combine pairs of shortcuts that meet at a low-degree node; hubs rely on existing edges."""
    low_degree_nodes = (
        shortcuts.groupBy("node")
        .count()
        .filter(col("count") <= _MAX_SHORTCUTS_PER_NODE)
    )
    adjacency = (
        lookup_join(shortcuts, low_degree_nodes, ["node"], "semi")
        .groupBy("node")
        .agg(collect_list(struct("other", "length")).alias("ends"))
    )
    return (
        adjacency.select(explode("ends").alias("a"), "ends")
        .withColumn("b", explode("ends"))
        .filter(col("a.other") != col("b.other"))
        .groupBy(col("a.other").alias("node"), col("b.other").alias("other"))
        .agg(F.min(col("a.length") + col("b.length")).alias("length"))
        .filter(col("length") <= _MAX_SHORTCUT_HOPS)
    )
