"""Tests that compare the shared operators with naive reference implementations."""

from collections import defaultdict
from itertools import accumulate, combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, floor, sort_array

from sirenlog.errors import InvalidParameter
from sirenlog.operators.dedupe import keep_greatest, keep_least
from sirenlog.operators.graphs import connected_components, compute_hops_from_leader
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.keywords import (
    MAX_INLINE_RULES,
    with_all_rules,
    with_first_rule,
)
from sirenlog.operators.numbering import (
    MAX_SMALL_TOP_N,
    number_by_position,
    number_in_order,
    top_n,
)
from sirenlog.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from sirenlog.operators.sessions import aggregate_by_slot, with_session_start
from sirenlog.operators.spelling import SEGMENT_LENGTH, find_single_edit_edges
from sirenlog.schemas import KEYWORD_RULE_SCHEMA
from tests.compare import collect_sorted_column, collect_row_counts

EDGE_SCHEMA = "node bigint, other bigint"


def bfs_distances(start, edges):
    """Return the hop count from `start` to each reachable node, using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def expected_components(edges):
    return {frozenset(bfs_distances(a, edges)) for a, b in edges if a != b}


def test_deduplication_keeps_one_row_per_key_and_sorts_nulls_lowest(spark):
    rows = [
        (None, 1, None),
        (None, None, "z"),
        (None, 1, "a"),
        ("k", 2, "🔥"),
        ("k", 2, "Ａ"),
    ]
    duplicates_df = spark.createDataFrame(rows * 2, "key string, rank int, text string")
    assert collect_row_counts(keep_greatest(duplicates_df, ["key"])) == {
        (None, 1, "a"): 1,
        ("k", 2, "🔥"): 1,
    }
    assert collect_row_counts(keep_least(duplicates_df, ["key"], ["text"])) == {
        (None, 1, None): 1,
        ("k", 2, "Ａ"): 1,
    }
    with pytest.raises(InvalidParameter):
        keep_greatest(duplicates_df, [])


def test_lookup_join_is_null_safe(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1)], "key string, value int")
    assert collect_row_counts(lookup_join(df, lookup_df, ["key"])) == {
        (None, 1): 2,
        ("a", None): 1,
    }


def test_row_numbers_are_contiguous_across_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).filter("id between 15 and 25 or id = 77")
    numbered = number_by_position(df, "n", start=2**40)
    assert collect_sorted_column(numbered.rows, "n") == list(
        range(2**40, 2**40 + numbered.size)
    )
    assert numbered.size == 12


def test_row_numbers_follow_sort_order_with_many_ties(spark):
    values = [*range(200), *[50] * 400]
    Random(1).shuffle(values)
    df = spark.createDataFrame(zip(values), "value int")
    numbered_df = number_in_order(df, "n", [desc("value")]).rows
    assert sorted(numbered_df.collect()) == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, block):
    times = {
        key: sorted(Random(key or "").sample(range(-50, 200), 40))
        for key in ("a", None)
    }
    df = spark.createDataFrame(
        [(key, t) for key in times for t in times[key]], "k string, t int"
    )
    t = col("t")
    aggregates = {
        "total": sum_before(t),
        "previous": max_before(t),
        "next": min_after(t),
    }
    assert collect_row_counts(
        with_running_aggregates(df, ["k"], ["t"], floor(t / block), **aggregates)
    ) == {
        (key, *row): 1
        for key, ts in times.items()
        for row in zip(ts, accumulate(ts, initial=0), [None, *ts], [*ts[1:], None])
    }


def test_session_ends_only_when_gap_is_exceeded(spark):
    seconds = [-21, -10, -1, 9, 9, 19, 30, 39, 49, 60]
    events_df = spark.createDataFrame(
        [("k", second) for second in seconds], "k string, second int"
    )
    slots_df = with_session_start(
        aggregate_by_slot(events_df, ["k"], gap=10), ["k"], gap=10
    )
    sessions_df = slots_df.groupBy("session_start").agg(F.max("last_second"))
    assert sorted(sessions_df.collect()) == [(-21, -21), (-10, 19), (30, 49), (60, 60)]


@pytest.fixture(scope="module")
def edges():
    """Return edges for a long path, a cycle, a star, a self-loop and a random graph, with some duplicates."""
    rng = Random(2)
    path = [(n, n + 1) for n in range(300)]
    cycle = [(1000 + n, 1000 + (n + 1) % 31) for n in range(31)]
    star = [(2000, 2000 + n) for n in range(1, 100)]
    random_edges = [
        (rng.randrange(3000, 3150), rng.randrange(3000, 3150)) for _ in range(140)
    ]
    return [*path, *cycle, *star, *star, (9000, 9000), *random_edges]


def test_connected_components_match_bfs(spark, edges):
    components_df = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    actual = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == sorted(
        map(sorted, expected_components(edges))
    )


def test_hops_are_shortest_distances_from_min_leader_at_any_depth(spark, edges):
    expected_leaders = [0, 1000, 2050, edges[-1][0], 7777]
    candidates = [(node, node) for node in (*expected_leaders, 150, 300, 1015, 2099)]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    hops_df = compute_hops_from_leader(
        edges_df, spark.createDataFrame(candidates, ["node", "leader"])
    )
    assert sorted(hops_df.collect()) == sorted(
        (node, leader, hops)
        for leader in expected_leaders
        for node, hops in bfs_distances(leader, edges).items()
    )


@pytest.mark.parametrize("stretch", [1, 2, SEGMENT_LENGTH])
def test_single_edit_edges_yield_same_components_as_brute_force(spark, stretch):
    def is_single_edit_match(a, b):
        shorter, longer = sorted((a, b), key=len)
        if [c for c in a if c.isdigit()] != [c for c in b if c.isdigit()]:
            return False
        edit_positions = [i for i in range(len(longer)) if longer[:i] == shorter[:i]]
        return any(
            longer[i + 1 :] in (shorter[i:], shorter[i + 1 :]) for i in edit_positions
        )

    all_texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("ab🔥\n1", repeat=length)
    ]
    texts = sorted({"", "a", "ab", "ba", "1a", "a1", *Random(3).sample(all_texts, 250)})
    spellings_df = spark.createDataFrame(zip(texts, texts), ["id", "text"])
    actual = find_single_edit_edges(
        spellings_df, "id", "text", stretch=stretch
    ).collect()
    assert all(is_single_edit_match(*pair) for pair in actual)
    assert expected_components(actual) == expected_components(
        [pair for pair in combinations(texts, 2) if is_single_edit_match(*pair)]
    )


def test_single_edit_is_detected_at_any_position_in_long_text(spark):
    text = "".join(Random(4).choices("abcñ ", k=3 * SEGMENT_LENGTH))
    variants = [
        text[:pos] + "x" + text[pos + n_replaced :]
        for pos in range(len(text) + 1)
        for n_replaced in (0, 1)
    ]
    pairs = [
        (n, spelling)
        for n, variant in enumerate(variants)
        for spelling in (text, variant)
    ]
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    spellings_df = spark.createDataFrame(rows, ["id", "pair", "text"])
    actual = find_single_edit_edges(
        spellings_df, "id", "text", within=["pair"]
    ).collect()
    assert expected_components(actual) == {
        frozenset({2 * n, 2 * n + 1}) for n in range(len(variants))
    }


def test_keywords_match_literally_in_priority_order(spark):
    keywords = [
        "",
        "%",
        "a.c",
        "ß",
        "gas ",
        "de gas",
        "DE GAS",
        "🔥 fuga de gas en casa",
        "(x",
    ]
    rules = [
        (n, -len(keyword), keyword, f"tipo {n}") for n, keyword in enumerate(keywords)
    ]
    texts = [
        None,
        "",
        "abc",
        "100%",
        "A.C(X",
        "masse",
        "gas",
        "🔥 Fuga de gas en casa",
    ] * 2
    df = spark.createDataFrame(zip(texts), "text string")
    rules_df = spark.createDataFrame(rules, KEYWORD_RULE_SCHEMA)

    matched_df = with_first_rule(df, "text", rules_df)
    actual = with_all_rules(matched_df, "text", rules_df).collect()
    assert len(actual) == len(texts)
    for text, first_match, all_matches in actual:
        expected = sorted(
            (priority, rule_id, label)
            for rule_id, priority, keyword, label in rules
            if text and keyword and keyword.upper() in text.upper()
        )
        assert (first_match, all_matches) == (min(expected, default=None), expected)


@pytest.mark.parametrize("fillers", [0, MAX_INLINE_RULES])
def test_small_and_large_rule_tables_handle_nulls_and_duplicates_identically(
    spark, fillers
):
    edge_case_rules = [
        (4, 2, "gas", "a"),
        (4, 2, "gas", "a"),
        (3, None, "de gas", None),
        (2, 2, "GAS", "b"),
    ]
    edge_case_rules += [
        (1, 0, None, "c"),
        (5, 0, "", "d"),
        (2**62 + 1, 1, 'ß"\\\x00🔥', 'ñ"\n'),
    ]
    filler_rules = [(10 + n, 0, f"palabra ausente {n}", "e") for n in range(fillers)]
    rules_df = spark.createDataFrame(
        filler_rules + edge_case_rules, KEYWORD_RULE_SCHEMA
    )
    expected = {
        None: [],
        "": [],
        "humo": [],
        "fuga de gas": [(None, 3, None), (2, 2, "b"), (2, 4, "a"), (2, 4, "a")],
        'ss"\\\x00🔥': [(1, 2**62 + 1, 'ñ"\n')],
    }
    df = spark.createDataFrame(zip([*expected] * 2), "text string")

    actual = with_all_rules(
        with_first_rule(df, "text", rules_df), "text", rules_df
    ).collect()
    assert sorted((row.text for row in actual), key=str) == sorted(
        [*expected] * 2, key=str
    )
    for text, first_match, all_matches in actual:
        assert (first_match, all_matches) == (
            next(iter(expected[text]), None),
            expected[text],
        )
    assert with_first_rule(df.limit(0), "text", rules_df).isEmpty()


def test_no_matches_without_valid_rules(spark):
    rules_df = spark.createDataFrame([(1, 1, "", "tipo")], KEYWORD_RULE_SCHEMA)
    assert with_all_rules(
        spark.sql("select 'gas' text"), "text", rules_df
    ).collect() == [("gas", [])]


@pytest.mark.parametrize("size", [MAX_SMALL_TOP_N, MAX_SMALL_TOP_N + 1])
def test_top_n_is_consistent_across_single_task_and_distributed_plans(
    spark, capsys, size
):
    top_df = top_n(spark.range(0, 5000, numPartitions=4), "n", [desc("id")], size)
    assert top_df.dtypes == [("n", "int"), ("id", "bigint")]
    assert top_df.collect() == [(n, 5000 - n) for n in range(1, size + 1)]
    top_df.explain()
    assert ("Window" in capsys.readouterr().out) == (size <= MAX_SMALL_TOP_N)
