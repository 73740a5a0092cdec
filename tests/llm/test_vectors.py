"""Tests for nearest-neighbour search and vector deduplication, against brute-force comparison."""

from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from sirenlog.llm import embedding_dedup, queries
from sirenlog.llm.embedding_dedup import (
    SortedNeighbourhood,
    find_near_duplicate_vectors,
)
from sirenlog.llm.neighbours import (
    build_index,
    compute_footrule_distances,
    measure_recall,
    search,
)
from tests.compare import collect_row_counts, sample_data_dir
from tests.llm import plain
from tests.llm.corpus import read_sample_rows, table

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def compute_recall(results, vectors, query_ids):
    """Return recall@10, asserting that every rank and score is correct."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(results):
        neighbours_by_query[query_id].append((score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert sorted(neighbours_by_query) == list(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        scores, ids = zip(*neighbours)
        assert neighbours == sorted(neighbours) and len(ids) == 10
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(distances.argsort(kind="stable")[:10]))
    return hits / (10 * len(neighbours_by_query))


def test_footrule_distance_from_inverted_index_equals_sum_of_rank_differences():
    rng = np.random.default_rng(0)
    query, *permutations = (rng.permutation(12)[:5] for _ in range(30))
    permutations = np.array(permutations)
    inverted_index = {
        pivot: np.nonzero(permutations == pivot)
        for pivot in np.unique(permutations).tolist()
    }

    def get_pivot_ranks(permutation):
        return np.array([[*permutation, pivot].index(pivot) for pivot in range(12)])

    expected = [
        np.abs(get_pivot_ranks(query) - get_pivot_ranks(permutation)).sum()
        for permutation in permutations
    ]
    assert (
        compute_footrule_distances(query, inverted_index, len(permutations)).tolist()
        == expected
    )


def test_query_recall_is_at_least_90_percent(spark):
    rows = sorted(
        read_sample_rows(sample_data_dir("sf0.1"), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    vectors = np.array([row["embedding"] for row in rows])
    results = queries.nearest_vectors(spark, sample_data_dir("sf0.1")).collect()
    assert compute_recall(results, vectors, range(0, len(rows), 100)) >= 0.9


def test_recall_holds_across_shards_and_blocks_with_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 32)) * rng.uniform(0.5, 2, (4000, 1))
    vectors[::3] = vectors[0] + rng.normal(size=(1334, 32)) * 0.01
    vectors[1::9] = vectors[1]
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    results_df = search(
        build_index(vectors_df, shard_rows=2001),
        vectors_df.filter("vec_id % 20 = 0"),
        block_rows=80,
    )
    assert compute_recall(results_df.collect(), vectors, range(0, 4000, 20)) >= 0.9


def test_measure_recall_detects_index_with_too_few_pivots(spark):
    vectors = (
        np.random.default_rng(0)
        .normal(size=(3000, 32))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, pivots=2)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    approx_nearest = {
        row.query_id: row.vec_id for row in search(index, queries_df, k=1).collect()
    }
    exact_nearest = {
        n: np.linalg.norm(vectors - vectors[n], axis=1).argsort()[1]
        for n in approx_nearest
    }
    expected_recall = len(approx_nearest.items() & exact_nearest.items()) / len(
        exact_nearest
    )
    assert expected_recall < 0.9 and measure_recall(
        index, queries_df, k=1
    ) == pytest.approx(expected_recall)


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), *enumerate(INVALID_VECTORS, 5)]
    vectors_df = table(spark, VECTOR_SCHEMA, rows)
    results_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id not in (1, 2, 3)")
    )
    assert sorted(results_df.collect()) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


def test_near_duplicates_match_brute_force_with_clusters_chains_and_borderline_pairs(
    spark,
):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 24))
    angles = np.arange(12)[:, None] * 0.3
    vector_sets = (
        base_vectors,
        base_vectors + rng.normal(size=base_vectors.shape) * 0.4,
        base_vectors[0] + rng.normal(size=base_vectors.shape) * 0.2,
        base_vectors[:2].repeat(40, axis=0),
        np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
    )
    vectors = np.concatenate(vector_sets).astype(np.float32).astype(float)
    ids = rng.permutation(len(vectors)).tolist()
    labels = np.arange(len(vectors)) % 50 == 7

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = plain.min_reachable_ids(ids, adjacency)
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
    )
    vectors_df = table(
        spark, VECTOR_SCHEMA, zip(ids, vectors.tolist(), labels.astype(int).tolist())
    )
    method = SortedNeighbourhood(window=16, block_rows=100)
    assert collect_row_counts(
        find_near_duplicate_vectors(vectors_df, method=method)
    ) == Counter(expected)


def test_dense_cluster_has_exact_link_counts_without_reshuffling_in_every_pass(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 24))
    vectors[:1000] = vectors[0] + rng.normal(size=(1000, 24)) * 0.03
    vectors[1000:1100] = vectors[0] + rng.normal(size=(100, 24)) * 0.35
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1

    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    with patch.object(
        embedding_dedup, "per_group", wraps=embedding_dedup.per_group
    ) as per_group_spy:
        result_df = find_near_duplicate_vectors(
            vectors_df, None, SortedNeighbourhood(window=16, block_rows=50)
        )
    assert [row.n_links for row in sorted(result_df.collect())] == expected.tolist()
    rows_per_pass = dict(
        per_group_spy.call_args.args[0].groupBy("sweep").count().collect()
    )
    assert sum(rows_per_pass.values()) < len(rows_per_pass) * rows_per_pass[0] / 2


def test_edge_case_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    singleton_rows = [
        (n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2, 10)
    ]
    singleton_rows += [
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], 2),
        (7, [1.0] * 3, 1),
    ]
    singleton_rows += [(None, [1.0, 0.0], 1)]
    linked_rows = [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (1, [9.0, 0.1], 1),
        (3, [1.0, -0.0], 1),
    ]
    expected = Counter((row[0], 0, row[0], True) for row in singleton_rows)
    expected.update((row[0], 3, 1, row[0] == 1) for row in linked_rows)
    assert (
        collect_row_counts(
            find_near_duplicate_vectors(
                table(spark, VECTOR_SCHEMA, singleton_rows + linked_rows)
            )
        )
        == expected
    )
