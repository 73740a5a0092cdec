"""Tests for the normalise, curate and report steps and their intermediate stages."""

import csv
from datetime import date

import pytest
from sirenlog.plans.facts import write_facts
from sirenlog.quality.posts import quarantine_posts
from sirenlog.schemas import CURATED_SCHEMA, NORMALISED_SCHEMA, POST_SCHEMA, RAW_SCHEMA
from sirenlog.sources.tables import read_table
from tests.compare import collect_sorted_column, collect_row_counts
from tests.rows import make_df, make_post, format_api_timestamp
from tests.stops import fail_first_attempt

INVALID_POSTS = [
    make_post("1"),
    make_post("1"),
    make_post(None, "https://x.test"),
    make_post("2", created_at="ayer"),
    make_post("3", ingest_ts=format_api_timestamp(-1)),
]


def test_write_facts_counts_rejected_posts(spark, tmp_path):
    result = write_facts(
        make_df(spark, POST_SCHEMA, INVALID_POSTS), f"{tmp_path}/facts"
    )
    assert collect_sorted_column(result.rows, "tweet_id") == ["1", "3"]
    assert result.counts == {"rows": 2, "without_id": 1, "unreadable_times": 1}


@pytest.mark.parametrize("retried", [False, True])
def test_quarantine_preserves_all_rows_and_counts_each_violation(
    spark, tmp_path, retried
):
    posts_df = make_df(spark, POST_SCHEMA, INVALID_POSTS)
    result = quarantine_posts(
        fail_first_attempt(posts_df) if retried else posts_df, f"{tmp_path}/screened"
    )
    assert collect_row_counts(result.usable) + collect_row_counts(
        result.faulty.drop("faults")
    ) == collect_row_counts(posts_df)
    assert collect_sorted_column(result.faulty, "faults") == [
        "bad_time",
        "fetched_early",
        "no_id, no_text",
    ]
    violation_counts = dict.fromkeys(
        ["no_id", "bad_time", "no_text", "fetched_early"], 1
    )
    assert result.counts == {"rows": 5, **violation_counts}
