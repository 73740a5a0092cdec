"""Tests for SimHash fingerprints and pigeonhole search, against brute-force pairwise comparison."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from sirenlog.llm import pigeonhole, queries
from sirenlog.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    assign_near_duplicate_groups,
)
from tests.compare import collect_row_counts
from tests.llm import plain
from tests.llm.corpus import documents, generate_text, read_sample_rows, table
from tests.test_plans import get_physical_plan


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "one two",
        "A b\x0bC\x0cd\re",
        "É é a\xa0b \x1f c",
        generate_text(1, 70_000),
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert SimHash().fingerprint(text.encode()) % 2**64 == plain.fingerprint(text)


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(0).random((200, 3, 4)).cumsum(axis=2)
    valid_allocations = [
        allocation for allocation in product(range(4), repeat=3) if sum(allocation) == 3
    ]
    for row, thresholds in zip(costs, pigeonhole.allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda allocation: row[range(3), allocation].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]
    partitions = pigeonhole.partition_correlated_bits(bits.T @ bits, len(bits), 3)
    assert set(range(0, 64, 4)) <= set(partitions[0])
    assert sorted(sum(partitions, [])) == list(range(64))


def test_larger_corpus_uses_fewer_wider_partitions():
    assert [
        pigeonhole.choose_partition_count(size, 2) for size in (10**5, 10**10)
    ] == [3, 2]


@pytest.mark.parametrize(("distance", "parts"), [(2, None), (3, 2)])
def test_finds_all_close_pairs_with_skewed_buckets(spark, distance, parts):
    rng = np.random.default_rng(1)
    uniform = rng.integers(-(2**63), 2**63, 300)
    flip_masks = np.bitwise_xor.reduce(1 << rng.integers(0, 64, (300, 2)), axis=1)
    cluster = uniform[0] ^ (rng.integers(0, 2, (1500, 13)) @ (1 << np.arange(3, 64, 5)))
    fingerprints = np.unique(np.concatenate([uniform, uniform ^ flip_masks, cluster]))
    nodes_df = table(spark, "print long", zip(fingerprints.tolist())).selectExpr(
        "print as node"
    )

    hamming_distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints).view(np.uint64)
    )
    close_indices = np.argwhere(np.tril(hamming_distances <= distance, -1))
    pairs_df = pigeonhole.find_close_pairs(nodes_df, distance, parts, bucket_size=8)
    assert set(collect_row_counts(pairs_df)) == set(
        map(tuple, fingerprints[close_indices].tolist())
    )
    thresholds = pigeonhole.fit_layout(nodes_df, distance, parts).thresholds(
        fingerprints
    )
    assert parts or len(np.unique(thresholds, axis=0)) > 1


def test_query_matches_brute_force(spark, supplied_dir):
    ids, texts = zip(
        *((r["doc_id"], r["text"]) for r in read_sample_rows(supplied_dir, "documents"))
    )
    fingerprints = np.array(list(map(plain.fingerprint, texts)), np.uint64)
    components = plain.min_reachable_ids(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    )
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), components)
    assert collect_row_counts(queries.simhash_groups(spark, supplied_dir)) == Counter(
        expected
    )


LONG_TEXT = generate_text("long", 20_000)
EDGE_CASE_DOCUMENTS = [
    (5, None),
    (3, ""),
    (4, " "),
    (7, LONG_TEXT),
    (7, LONG_TEXT),
    (9, LONG_TEXT + " more"),
    (None, LONG_TEXT),
]
EDGE_CASE_DOCUMENTS += [
    (7, "another text"),
    (None, "without any id"),
    (None, "without any id"),
]


def test_edge_case_rows_are_grouped_by_text(spark):
    groups_df = assign_near_duplicate_groups(
        documents(spark, EDGE_CASE_DOCUMENTS)
    ).drop("fingerprint")
    expected = {
        (5, 3): 1,
        (3, 3): 1,
        (4, 3): 1,
        (7, 7): 3,
        (9, 7): 1,
        (None, 7): 1,
        (None, None): 2,
    }
    assert collect_row_counts(groups_df) == expected


def test_deduplication_keeps_one_full_row_per_group(spark):
    expected_rows = [
        (3, ""),
        (7, LONG_TEXT),
        (7, "another text"),
        (None, "without any id"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, EDGE_CASE_DOCUMENTS))
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        documents(spark, expected_rows)
    )


def test_deduplication_shuffles_texts_only_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(drop_near_duplicates(documents(session, [(1, "text")])))
    assert plan.count("Exchange hashpartitioning(document") == len(["texts", "leaders"])
