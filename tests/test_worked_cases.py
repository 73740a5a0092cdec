"""Edge-case tests for queries, using small inputs and hand-computed results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from sirenlog.analytics import queries as analytics
from sirenlog.functions.times import DAY, HOUR
from sirenlog.loads import queries as loads
from sirenlog.plans import queries as plans
from sirenlog.quality import queries as quality
from tests.rows import (
    NOON,
    make_response_body,
    write_data_dir,
    make_incident,
    make_page,
    make_post,
    format_api_timestamp,
)

TODAY = NOON.date()
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
HOUSE = "Incendio estructural"
NO_TYPE = "Incidente"

# Seconds from noon to the end of the local day, and to the end of the local month.
MIDNIGHT = 12 * HOUR
MONTH_END = 16 * DAY + MIDNIGHT


def date_at_offset(days):
    return TODAY + timedelta(days)


def normalise_value(value):
    """Convert timestamps to seconds after `NOON` and round floats for comparison."""
    if isinstance(value, datetime):
        return int((value - NOON).total_seconds())
    return round(value, 9) if isinstance(value, float) else value


@pytest.fixture
def gives(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks the rows matching `row_filter`."""

    def assert_query_result(query, expected, row_filter=lambda row: True, **tables):
        actual_rows = (
            query(spark, write_data_dir(tmp_path, tables)).toArrow().to_pylist()
        )
        actual_counts = Counter(
            tuple(map(normalise_value, row.values()))
            for row in actual_rows
            if row_filter(row)
        )
        assert actual_counts == Counter(
            tuple(map(normalise_value, row)) for row in expected
        )

    return assert_query_result


def make_stored_incident(text, run="1", **overrides):
    return make_incident(text, run_ts=run, **overrides)


def posts(*texts, **overrides):
    """Build one post per text or (text, offset in seconds) pair, with ids numbered from 0."""
    pairs = (text if isinstance(text, tuple) else (text, 0) for text in texts)
    id_prefix = overrides.get("source_username", "")
    return [
        make_post(f"{id_prefix}{n}", text, offset, **overrides)
        for n, (text, offset) in enumerate(pairs)
    ]


def make_stage_file(file_id, header, *rows):
    return {
        "file_id": file_id,
        "file_name": "old",
        "header": header.split(),
        "cells": rows,
    }


def test_conform_uses_first_exact_header_match_and_nulls_invalid_dates(gives):
    rows = [" 2024-02-29 10:00", "a", "b"], ["2023-02-29"], ["2024-02-29x"], None
    files = [
        make_stage_file(1, "fecha unidades unidades", *rows),
        make_stage_file(2, "Username", ["x"]),
    ]
    null_rows = [
        (*row_key, None, None, None, None, None)
        for row_key in [(1, 2), (1, 3), (1, 4), (2, 1)]
    ]
    expected = [(1, 1, date(2024, 2, 29), None, None, None, "a"), *null_rows]
    gives(plans.conform_mixed_files, expected, stage_files=files)


def test_date_is_derived_per_file_and_rolls_over_at_local_midnight(gives):
    files = [
        make_stage_file(
            1,
            "created_at",
            [format_api_timestamp(MIDNIGHT - 1)],
            [format_api_timestamp(MIDNIGHT)],
        ),
        make_stage_file(2, "created_at fecha", [format_api_timestamp(), None]),
        make_stage_file(3, "texto", ["x"]),
    ]
    expected = [
        (1, 1, TODAY, True),
        (1, 2, date_at_offset(1), True),
        (2, 1, None, False),
    ]
    gives(plans.mixed_file_dates, expected, stage_files=files)


def test_reverted_profile_creates_new_history_version(gives):
    observations = [("A", 0), ("A", 1), ("A", 2), ("B", 2), (None, 3), ("A", 4)]
    rows = [
        make_post("1", name=name, ingest_ts=format_api_timestamp(offset))
        for name, offset in observations
    ]
    versions = [
        ("A", format_api_timestamp(0), format_api_timestamp(2)),
        ("B", format_api_timestamp(2), format_api_timestamp(4)),
        ("A", format_api_timestamp(4), None),
    ]
    expected = [
        ("7", n, "norte", name, True, *valid_range)
        for n, (name, *valid_range) in enumerate(versions, 1)
    ]
    gives(loads.author_profile_history, expected, raw_posts=rows)


def test_cursor_uses_max_numeric_id_and_counts_failures_since_last_success(gives):
    valid_page = make_page(
        1, make_response_body(*map(make_post, ["99", "0100", "9" * 20, "12x"]))
    )
    pages = [
        make_page(0, ""),
        valid_page,
        make_page(2, "", fetched_at=valid_page["fetched_at"]),
        make_page(3, "<html>"),
    ]
    pages += [
        make_page(4, make_response_body(make_post("9" * 19)), source_username="sur")
    ]
    profiles = [{"source_username": "este", "id": "1", "username": "este"}]
    expected = [
        ("norte", "100", HOUR, 1),
        ("sur", "9" * 19, 4 * HOUR, 0),
        ("este", None, None, 0),
    ]
    gives(loads.fetch_cursors, expected, api_pages=pages, account_profiles=profiles)


def test_run_changes_diffs_last_two_runs_in_lexicographic_order(gives):
    rows = [
        make_stored_incident("oldest", "10"),
        make_stored_incident("same", "8"),
        make_stored_incident("same", "9"),
        make_stored_incident("gone", "8"),
    ]
    rows += [
        make_stored_incident("new", "9"),
        make_stored_incident("x", "8", unidades=None),
        make_stored_incident("x", "9", unidades=""),
    ]
    changes = [
        ("gone", "dropped", "Incendio", "B-1", None, None),
        ("new", "added", None, None, "Incendio", "B-1"),
        ("x", "changed", "Incendio", None, "Incendio", ""),
    ]
    expected = [(TODAY, "norte", "SUR 12, Chile", *change) for change in changes]
    gives(loads.run_changes, expected, curated_runs=rows)


def test_polling_gap_requires_full_page_starting_after_previous_posts(gives):
    offsets_by_page = [(0, 10), (10, 20), (21, 30), (21, 30), (99,)]
    bodies = (
        make_response_body(*(make_post("1", at=offset) for offset in offsets))
        for offsets in offsets_by_page
    )
    pages = [make_page(n, body, max_results=2) for n, body in enumerate(bodies)]
    gives(quality.polling_gaps, [(2, "norte", 20, 21)], api_pages=pages)


def test_stage_reconciliation_counts_duplicates_by_id_and_content(gives):
    rows = [
        make_post("1", "a"),
        make_post("1", "a "),
        make_post("01", "a"),
        make_post(None, "A"),
    ]
    rows += [make_post("1", "a", created_at="ayer")]
    gives(quality.stage_reconciliation, [("norte", 5, 1, 1, 2, 3, 2)], raw_posts=rows)


def test_sheet_reconciliation_normalises_both_sides(gives):
    texts = [" both ", "both", "NaN", "CASE"]
    sheet_rows = [
        make_incident(text, row_no=n, fecha="2025-01-15 00:00:00")
        for n, text in enumerate(texts)
    ]
    curated_rows = [
        make_stored_incident("both"),
        make_stored_incident("both", "2"),
        make_stored_incident(""),
        make_stored_incident("case"),
        make_stored_incident("lost"),
    ]
    expected = [("norte", 2, 2, 1, 1)]
    gives(
        quality.sheet_reconciliation,
        expected,
        sheet_rows=sheet_rows,
        curated_runs=curated_rows,
    )


def test_extraction_coverage_groups_by_local_month(gives):
    rows = posts(
        ("CASA B-1", MONTH_END - 1), "INCENDIO", "B-1", None, ("aviso", MONTH_END)
    )
    expected = [
        ("norte", JANUARY, 4, 0.5, 0.25, 0.5),
        ("norte", FEBRUARY, 1, 0.0, 1.0, 0.0),
    ]
    gives(quality.extraction_coverage, expected, raw_posts=rows * 2)


def test_rule_conflicts_counts_post_once_per_overridden_rule(gives):
    rows = posts(
        "INCENDIO FORESTAL CASA VIVIENDA", "FORESTAL", "INCENDIO CASA", "aviso"
    )
    overridden = [("Incendio forestal", rule, 1, 0.5) for rule in (HOUSE, "Incendio")]
    gives(
        quality.rule_conflicts,
        [*overridden, (HOUSE, "Incendio", 1, 1.0)],
        raw_posts=rows,
    )


def test_rule_accuracy_uses_latest_labelled_review(gives):
    labels = [
        ("0", "Otro"),
        ("0", HOUSE),
        ("0", None),
        ("1", "Otro"),
        ("absent", HOUSE),
    ]
    reviews = [
        {"review_id": n, "tweet_id": tweet_id, "reviewed_at": NOON, "label": label}
        for n, (tweet_id, label) in enumerate(labels)
    ]
    expected = [(HOUSE, 2, 1, 1, 0.5, 1.0), ("Otro", 0, 1, 0, None, 0.0)]
    gives(
        quality.rule_accuracy,
        expected,
        raw_posts=posts(*["CASA"] * 3),
        post_reviews=reviews,
    )


def test_unclassified_terms_require_four_letters_and_unclassified_majority(gives):
    rows = posts("gato ave humo gato", "gato árbol", "CASA gato", "CASA humo")
    gives(
        quality.unclassified_terms,
        [(1, "GATO", 2, 3), (2, "ÁRBOL", 1, 1)],
        raw_posts=rows,
    )


def test_radio_code_types_uses_first_whole_token_match(gives):
    rows = posts("10-2,CASA 10-3", "10-2 aviso", "10-0-1-2 110-2 10-2.", None)
    expected = [
        ("10-2", HOUSE, 1, 0.5),
        ("10-2", NO_TYPE, 1, 0.5),
        (None, NO_TYPE, 2, 1.0),
    ]
    gives(quality.radio_code_types, expected, raw_posts=rows)


def test_repeated_dst_hour_is_grouped_into_one_bucket(gives):
    utc_times = ["01:59:59", "02:00:00", "03:59:59", "04:00:00"]
    rows = [
        make_post(utc_time, created_at=f"2025-04-06T{utc_time}Z")
        for utc_time in utc_times
    ]
    expected = [(HOUSE, 6, 22, 1, 0.25), (HOUSE, 6, 23, 2, 0.5), (HOUSE, 7, 0, 1, 0.25)]
    gives(analytics.hour_weekday_profile, expected, raw_posts=rows)


def test_prior_year_to_date_carries_over_months_without_incidents(gives):
    dates = [date(2024, 1, 31), date(2024, 12, 31), JANUARY, TODAY, FEBRUARY]
    expected = [
        ("norte", date(2024, 1, 1), 1, 1, 0, 0, None),
        ("norte", date(2024, 12, 1), 1, 2, 0, 0, None),
        ("norte", JANUARY, 2, 2, 1, 1, 1.0),
        ("norte", FEBRUARY, 1, 3, 0, 1, None),
    ]
    gives(
        analytics.year_over_year,
        expected,
        curated_runs=[make_stored_incident("a", fecha=d) for d in dates],
    )


def test_new_locations_is_case_insensitive_and_accent_sensitive(gives):
    locations = ["sur 12, chile", "SÚR 12, Chile", "súr 12, Chile", "", None]
    rows = [
        make_incident(ubicacion=location, fecha=d)
        for location in locations
        for d in (None, TODAY)
    ]
    expected = [("SÚR 12, CHILE", 2, TODAY)]
    gives(
        analytics.new_locations,
        expected,
        normalised_rows=rows,
        curated_runs=[make_stored_incident("a")],
    )


def test_aliases_link_transitively_at_edit_distance_one_unless_numbers_differ(gives):
    locations = ["SUR 1", "SURE 1", "sure 1", "PURE 1", "SUR 2", "SOL 1"]
    alias_counts = [("SUR 1", 1), ("SURE 1", 2), ("PURE 1", 1)]
    expected = [("norte", *alias_count, "SURE 1", 3) for alias_count in alias_counts]
    expected += [("norte", location, 1, location, 1) for location in locations[-2:]]
    rows = [make_stored_incident("a", ubicacion=location) for location in locations]
    gives(analytics.location_aliases, expected, curated_runs=rows)


def test_episodes_split_on_gaps_over_one_hour_and_order_ids_lexicographically(gives):
    rows = [make_post("9", "SUR B-1"), make_post("10", "SALE Q-1 A INCENDIO SUR")]
    rows += [
        make_post("11", "SALE B1 A SUR", HOUR),
        make_post("12", "SUR", 2 * HOUR + 1),
    ]
    expected = [
        ("10", "norte", "SUR", "Incendio", 0, HOUR, 3, 1, 2),
        ("12", "norte", "SUR", NO_TYPE, 2 * HOUR + 1, 2 * HOUR + 1, 1, 0, 0),
    ]
    gives(analytics.incident_episodes, expected, raw_posts=rows)


def test_back_to_back_episodes_are_not_concurrent(gives):
    rows = posts("SUR", ("ESTE", HOUR)) + posts(
        "SUR", ("ESTE", HOUR - 1), source_username="sur"
    )
    expected = [("norte", 2, 1, 0, 2 * HOUR), ("sur", 2, 2, HOUR - 1, 2 * HOUR - 1)]
    gives(analytics.peak_concurrent_episodes, expected, raw_posts=rows)


def test_unit_workload_counts_post_once_per_distinct_unit(gives):
    rows = posts("B-1 B1 A-2", ("SALE B-1 A SUR", MONTH_END - 1), ("B-1", MONTH_END))
    expected = [
        ("norte", "B-1", JANUARY, "Carro Bomba", 2, 1, 2, 2 / 3),
        ("norte", "A-2", JANUARY, "Ambulancia", 1, 0, 1, 1 / 3),
        ("norte", "B-1", FEBRUARY, "Carro Bomba", 1, 0, 1, 1.0),
    ]
    gives(analytics.unit_workload, expected, raw_posts=rows * 2)


def test_unit_pairs_require_two_shared_episodes(gives):
    rows = posts(
        "SUR B-9", ("SUR B-10", HOUR), "ESTE B-10 B-9 Q-1", ("ESTE B-9", HOUR + 1)
    )
    gives(analytics.unit_pairs, [("norte", "B-10", "B-9", 2, 2 / 3)], raw_posts=rows)


def test_dispatch_gap_one_hour_threshold_is_inclusive(gives):
    rows = posts("B-1", "B-1 Q-1", ("B-1", HOUR), ("B-1", 2 * HOUR + 1))
    expected = [("norte", "B-1", 2, 1, HOUR, HOUR + 1, HOUR + 0.5)]
    gives(analytics.unit_dispatch_gaps, expected, raw_posts=rows)


@pytest.mark.parametrize(
    ("size", "frequent"), [(400, [("Q", 1), ("B, Q", 2)]), (401, [])]
)
def test_frequent_unit_sets_require_min_support_of_one_in_200_episodes(
    gives, size, frequent
):
    unit_sets = ["B-1 Q-1", "B-1 Q-1", "B-1 Z-1", *["B-1 B-2"] * (size - 3), ""]
    rows = posts(*(f"SUR {n} {units}" for n, units in enumerate(unit_sets)))
    expected = [("B", 1, size, 1.0), *((*itemset, 2, 2 / size) for itemset in frequent)]
    gives(analytics.frequent_unit_sets, expected, raw_posts=rows)


def test_cross_account_reports_match_posts_1_to_3600_seconds_apart(gives):
    offset_by_account = {"a": 0, "b": 0, "c": HOUR, "d": HOUR + 1}
    rows = [
        make_post(account, at=offset, source_username=account)
        for account, offset in offset_by_account.items()
    ]
    rows += [make_post("no units", "CASA SUR 12", 5, source_username="e")]
    expected = [(*pair, 1, 1) for pair in ("ac", "bc", "cd")]
    gives(analytics.cross_account_reports, expected, raw_posts=rows)


def test_mutual_aid_edge_requires_two_days_in_same_direction(gives):
    account_pairs = ["ab", "ab", "bc", "bc", "dc", "dc", "de", "ed"]
    rows = [
        make_post(f"{n}{account}", at=n * DAY + position, source_username=account)
        for n, pair in enumerate(account_pairs)
        for position, account in enumerate(pair)
    ]
    network = [
        ("a", "b", 1, 4, 1),
        ("b", "b", 2, 4, 0),
        ("c", "b", 2, 4, 1),
        ("d", "b", 1, 4, 2),
    ]
    gives(
        analytics.mutual_aid_networks, [*network, ("e", "e", 0, 1, 0)], raw_posts=rows
    )


def test_posts_link_transitively_by_place_or_url_within_one_hour(gives):
    rows = [make_post("9", "SUR"), make_post("10", "SUR https://x.test/a")]
    rows += [make_post("3", "ESTE https://x.test/a", HOUR, source_username="sur")]
    rows += [make_post("4", "ESTE https://x.test/a", 2 * HOUR + 1)]
    expected = [(tweet_id, "10", 3, 2) for tweet_id in ("9", "10", "3")] + [
        ("4", "4", 1, 1)
    ]
    gives(analytics.linked_incident_groups, expected, raw_posts=rows)
