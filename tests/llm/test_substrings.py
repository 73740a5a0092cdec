"""Tests for substring deduplication, against a brute-force reference that stores every window."""

import random

import pytest
from pyspark.sql.functions import array, col, xxhash64

from sirenlog.llm import queries, sql
from sirenlog.llm.postings import find_duplicate_keys
from sirenlog.llm.substrings import (
    FactorizationConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.compare import assert_matches_sql, collect_row_counts
from tests.llm import plain
from tests.llm.corpus import documents, generate_text, small_arrow_batches


def test_query_matches_reference_sql(spark, supplied_dir):
    result_df = queries.removed_repeats(spark, supplied_dir)
    assert_matches_sql(result_df, sql.DEDUPLICATED_SUBSTRINGS, supplied_dir)


@pytest.mark.parametrize(
    "parser", [FactorizationConfig(6, block_windows=5), FactorizationConfig(1)]
)
def test_removes_exactly_the_words_in_overlapping_duplicate_spans(spark, parser):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcé", k=rng.randrange(60))) for _ in range(80)]
    with small_arrow_batches(spark):
        deduplicated_df = remove_duplicate_spans(
            documents(spark, list(enumerate(texts, -40))[::-1]), parser
        )
        remaining_words = [
            plain.words_of(row.text)
            for row in deduplicated_df.orderBy("doc_id").collect()
        ]
    assert remaining_words == plain.remove_repeated_spans(texts, parser.window)


def test_factorization_resumes_before_previous_factor_ends():
    assert FactorizationConfig(3).factors(b"a b c d", b"a b c x b c d", False) == [
        (0, 3, 0),
        (1, 3, 4),
    ]
    assert FactorizationConfig(3).factors(b"a a a a a", b"a a a a a", True) == [
        (1, 4, 0)
    ]


def test_duplicate_span_reports_source_document_and_offset(spark):
    passage = generate_text("shared", 55)
    rows = [
        (1, f"{generate_text(1, 7)} {passage}"),
        (2, f"{generate_text(2, 30)} {passage} {generate_text(3, 30)}"),
    ]
    spans_df = find_duplicate_spans(documents(spark, rows)).drop("edition")
    assert spans_df.collect() == [(2, 30, 55, 1, 7)]


def test_finds_duplicate_keys_across_batches_and_ranges(spark):
    keys = array(xxhash64(col("id") % 500), xxhash64("id", "id")).alias("keys")
    keys_df = spark.range(0, 1000, numPartitions=4).select(
        col("id").alias("holder"), keys
    )
    duplicates_df = find_duplicate_keys(keys_df, range_postings=99).drop("key")
    assert collect_row_counts(duplicates_df) == {
        (row_id, row_id - 500): 1 for row_id in range(500, 1000)
    }


def test_preserves_rows_whitespace_and_columns_on_edge_cases(spark):
    passage = generate_text("shared", 20)
    long_text = generate_text("long", 60_000)
    cases = [
        (1, None, None, 0, 0),
        (2, " \n", " \n", 0, 0),
        (3, f" {passage}\t", f" {passage}\t", 20, 0),
        (3, f" {passage}\t", f" {passage}\t", 20, 0),
        (4, f"head\n{passage}\n\ntail  end", "head\ntail  end", 23, 20),
        (5, passage.rpartition(" ")[0], passage.rpartition(" ")[0], 19, 0),
        (6, f"{long_text} {long_text}", long_text, 120_000, 60_000),
        (7, "spam " * 5000, "spam", 5000, 4999),
        (None, passage, "", 20, 20),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    deduplicated_df = remove_duplicate_spans(docs_df)
    assert deduplicated_df.columns == [*docs_df.columns, "n_words", "n_removed"]
    actual = [
        (*row[:2], *row[-2:])
        for row in deduplicated_df.collect()
        if set(row[2:-2]) == {"own"}
    ]
    assert sorted(actual, key=str) == sorted(
        ((case[0], *case[2:]) for case in cases), key=str
    )
