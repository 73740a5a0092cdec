"""Approximate nearest neighbour search by Euclidean distance, using a permutation index.

Nearby vectors rank a set of pivots in a similar order. Each vector is added to the inverted files
of its nearest pivots, along with the pivot's rank. A query reads the inverted files of its own
nearest pivots, ranks the vectors by Spearman's footrule, and reranks the top candidates by exact
distance (Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files",
2008).

The index is sharded by vector id, so hot pivots and duplicate vectors are spread over all shards
instead of causing skew. Each task holds one shard and one block of queries.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from sirenlog.llm.tasks import make_batch_udf, per_group, materialize_and_clean_shuffles
from sirenlog.llm.vectors import to_matrix, usable
from sirenlog.parameters import require_positive

_ORDER_BATCH_SIZE = 1024
# Reranking starts with at least this many candidates per requested neighbour.
_INITIAL_RERANK_DEPTH = 16


@dataclass(frozen=True)
class PermutationIndex:
    """Materialized `vectors` and inverted `files`, keyed by `shard`.

    A slot is a vector's position within its shard when sorted by id.
    """

    pivots: Broadcast
    posted: int
    shards: int
    vectors: DataFrame
    files: DataFrame


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's `count` nearest pivots, nearest first."""
    relative_distances = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    nearest = relative_distances.argpartition(count - 1)[:, :count]
    order = np.take_along_axis(relative_distances, nearest, 1).argsort()
    return np.take_along_axis(nearest, order, 1).astype(np.int32)


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    by_id = df.filter(usable()).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return materialize_and_clean_shuffles(
        by_id.agg(F.min("embedding").alias("embedding"))
    )


def _with_pivot_order(
    df: DataFrame, pivots: Broadcast, pivots_per_vector: int
) -> DataFrame:
    def compute_pivot_orders(embeddings: pa.Array) -> list:
        starts = range(0, len(embeddings), _ORDER_BATCH_SIZE)
        batches = (
            to_matrix(embeddings.slice(start, _ORDER_BATCH_SIZE)) for start in starts
        )
        return [
            order
            for batch in batches
            for order in find_nearest_pivots(batch, pivots.value, pivots_per_vector)
        ]

    matching_dim_df = df.filter(size("embedding") == pivots.value.shape[1])
    pivot_order_udf = make_batch_udf(
        df.sparkSession, compute_pivot_orders, "array<int>"
    )
    return matching_dim_df.withColumn("order", pivot_order_udf("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _build_inverted_files(shard: pa.Table) -> tuple:
    orders = to_matrix(shard.sort_by("vec_id")["order"], np.int32)
    by_pivot = orders.ravel().argsort(kind="stable")
    pivots, starts = np.unique(orders.ravel()[by_pivot], return_index=True)
    offsets = np.append(starts, len(by_pivot)).astype(np.int32)
    postings = np.divmod(by_pivot.astype(np.int32), orders.shape[1])
    inverted_files = (pa.ListArray.from_arrays(offsets, values) for values in postings)
    return [shard["shard"][0].as_py()] * len(pivots), pivots, *inverted_files


def build_index(
    embeddings: DataFrame,
    pivots: int = 1024,
    posted_one_in: int = 8,
    shard_rows: int = 8192,
) -> PermutationIndex:
    """Index each valid vector under the nearest 1 / `posted_one_in` of the pivots.

    The pivots are a sample of at most `pivots` distinct vectors, and are the only vectors collected
    to the driver. Rows without an id are dropped, as are vectors that are null, zero, contain
    non-finite values, or differ from the most common dimension. Duplicate ids are deduplicated by
    keeping the minimum vector.
    """
    require_positive(pivots=pivots, posted_one_in=posted_one_in, shard_rows=shard_rows)
    deduped_df = _deduplicate_vectors(embeddings)
    num_rows, dim = deduped_df.agg(
        F.count("*"), mode(size("embedding"), deterministic=True)
    ).first()
    distinct_df = (
        deduped_df.filter(size("embedding") == dim).select("embedding").distinct()
    )
    sample = (
        distinct_df.orderBy(xxhash64("embedding")).limit(pivots).toArrow()["embedding"]
    )
    broadcast_pivots = deduped_df.sparkSession.sparkContext.broadcast(
        to_matrix(sample) if num_rows else np.empty((0, 0))
    )
    pivots_per_vector = -(-len(sample) // posted_one_in)
    num_shards = num_rows // shard_rows + 1
    vectors_df = deduped_df.filter(size("embedding") == dim).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    orders_df = _with_pivot_order(vectors_df, broadcast_pivots, pivots_per_vector).drop(
        "embedding"
    )
    schema = "shard int, pivot int, slots array<int>, places array<int>"
    inverted_files_df = materialize_and_clean_shuffles(
        per_group(orders_df, ["shard"], _build_inverted_files, schema)
    )
    return PermutationIndex(
        broadcast_pivots, pivots_per_vector, num_shards, vectors_df, inverted_files_df
    )


def compute_footrule_distances(
    order: np.ndarray, inverted_files: dict[int, tuple], num_vectors: int
) -> np.ndarray:
    """Return the footrule distance from a query's pivot `order` to that of each indexed vector.

    A pivot missing from one list is ranked just past the end of that list. All lists with no pivot
    in common are therefore equally far apart, and each matching posting reduces that distance.
    """
    length = len(order)
    postings = [
        (rank, *inverted_files[pivot])
        for rank, pivot in enumerate(order.tolist())
        if pivot in inverted_files
    ]
    if not postings:
        return np.full(num_vectors, length * (length + 1.0))
    slots = np.concatenate([slots for _, slots, _ in postings])
    max_ranks = np.concatenate([np.maximum(ranks, rank) for rank, _, ranks in postings])
    return length * (length + 1) - 2 * np.bincount(
        slots, length - max_ranks, num_vectors
    )


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    k: int,
    least_share: float,
) -> tuple:
    """Return the `k` nearest slots and their distances, doubling the depth until none improves."""
    slots, distances = np.empty(0, int), np.empty(0)
    start = 0
    depth = max(_INITIAL_RERANK_DEPTH * k, int(least_share * len(candidates)))
    while start < len(candidates):
        previous_count = len(slots)
        new_slots = candidates[start:depth]
        slots = np.append(slots, new_slots)
        distances = np.append(
            distances, np.sqrt(((vectors[new_slots] - query) ** 2).sum(axis=1))
        )
        top_k = np.lexsort((slots, distances))[:k]
        slots = slots[top_k]
        distances = distances[top_k]
        start = depth
        depth = 2 * depth
        if top_k.max() < previous_count:
            break
    return slots, distances


def _search_shard(
    cell: pa.Table, k: int, exclude_own: bool, least_share: float
) -> list:
    queries, indexed_rows, postings = (
        cell.filter(pc.is_valid(cell[name])) for name in ("query_id", "vec_id", "pivot")
    )
    if not (len(queries) and len(indexed_rows)):
        return [[], [], []]
    indexed_rows = indexed_rows.sort_by("vec_id")
    ids = indexed_rows["vec_id"].to_numpy()
    vectors = to_matrix(indexed_rows["embedding"])
    inverted_files = {
        pivot.as_py(): (slots.values.to_numpy(), ranks.values.to_numpy())
        for pivot, slots, ranks in zip(
            postings["pivot"], postings["slots"], postings["places"]
        )
    }
    results = []
    for query_id, query, order in zip(
        queries["query_id"].to_numpy(),
        to_matrix(queries["embedding"]),
        to_matrix(queries["order"], int),
    ):
        ranked = compute_footrule_distances(order, inverted_files, len(ids)).argsort(
            kind="stable"
        )
        candidates = ranked[ids[ranked] != query_id] if exclude_own else ranked
        slots, distances = _rerank(query, vectors, candidates, k, least_share)
        results.append((np.full(len(slots), query_id), ids[slots], distances))
    return [np.concatenate(column) for column in zip(*results)]


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    exclude_own: bool = True,
    block_rows: int = 8192,
    least_share: float = 1 / 32,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the exact distance in double precision, and ties go to the smaller id. If there are
    fewer than `k` candidates, all are returned; `exclude_own` excludes the query's own id. Queries
    are filtered and deduplicated like the indexed rows, and invalid ones produce no results. Other
    columns are ignored. An empty index or query set produces empty output.

    At least `least_share` of each shard is reranked exactly, so 1 makes the search exhaustive.
    """
    require_positive(k=k, block_rows=block_rows)
    queries_df = _deduplicate_vectors(queries)
    num_blocks = queries_df.count() // block_rows + 1
    queries_df = _with_pivot_order(queries_df, index.pivots, index.posted).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    queries_df = queries_df.withColumn("shard", _explode_partition_ids(index.shards))
    cells_df = (
        index.vectors.unionByName(index.files, allowMissingColumns=True)
        .withColumn("block", _explode_partition_ids(num_blocks))
        .unionByName(
            queries_df.withColumnRenamed("vec_id", "query_id"), allowMissingColumns=True
        )
    )
    search_fn = partial(
        _search_shard, k=k, exclude_own=exclude_own, least_share=least_share
    )
    schema = "query_id long, vec_id long, score double"
    candidates_df = per_group(cells_df, ["shard", "block"], search_fn, schema)
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def measure_recall(
    index: PermutationIndex, queries: DataFrame, k: int = 10
) -> float | None:
    """Return recall@k of `search` against brute force, or None if there are no true neighbours."""
    approximate_df = search(index, queries, k).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    exact_df = search(index, queries, k, least_share=1).join(
        approximate_df, ["query_id", "vec_id"], "left"
    )
    return exact_df.agg(avg(zeroifnull("hit"))).first()[0]
