"""Tests for timestamp and date parsing. The session time zone is neither UTC nor Chile's."""

from datetime import date

from sirenlog.functions.times import (
    to_local_date,
    parse_date,
    parse_timestamp,
    format_utc_timestamp,
    to_local_time,
)
from sirenlog.rules import ISLAND_ZONE
from tests.rows import apply_column_function


def test_supported_formats_parse_to_same_timestamp(spark):
    inputs = (
        "2025-01-15T01:00:00Z",
        "2025-01-15T01:00:00.999999999Z",
        "2025-01-15 01:00:00",
        "2025-01-15T03:00:00+02:00",
        "2025-01-14T21:30:00.5-03:30",
    )
    timestamps = apply_column_function(
        spark, lambda text: format_utc_timestamp(parse_timestamp(text)), inputs
    )
    assert timestamps == dict.fromkeys(inputs, "2025-01-15T01:00:00Z")


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    invalid_inputs = (
        *(None, "", "ayer", "2025-01-15", "2025-01-15T01:00Z", "2025-1-5T01:00:00Z"),
        *("2025-02-30T10:15:00Z", "2025-01-15T24:00:00Z", "2025-01-15T23:59:60Z"),
        *(
            " 2025-01-15T01:00:00Z",
            "2025-01-15T01:00:00Z\n",
            "2025-01-15T01:00:00+25:00",
        ),
    )
    assert apply_column_function(
        spark, parse_timestamp, invalid_inputs
    ) == dict.fromkeys(invalid_inputs)


def test_to_local_date_handles_dst(spark):
    expected = {
        "2025-01-15T02:59:59Z": date(2025, 1, 14),
        "2025-01-15T03:00:00Z": date(2025, 1, 15),
        "2025-07-15T03:30:00Z": date(2025, 7, 14),
        "2025-04-06T03:30:00Z": date(2025, 4, 5),
        "2024-09-08T04:00:00Z": date(2024, 9, 8),
        "1969-12-31T12:00:00Z": date(1969, 12, 31),
    }
    assert (
        apply_column_function(
            spark, lambda text: to_local_date(parse_timestamp(text)), expected
        )
        == expected
    )


def test_to_local_date_accepts_custom_time_zone(spark):
    expected = {"2025-01-15T04:00:00Z": date(2025, 1, 14)}
    assert (
        apply_column_function(
            spark,
            lambda text: to_local_date(parse_timestamp(text), ISLAND_ZONE),
            expected,
        )
        == expected
    )


def test_repeated_dst_hour_maps_to_same_local_time(spark):
    utc_timestamps = ("2025-04-06T02:30:00Z", "2025-04-06T03:30:00Z")
    local_times = apply_column_function(
        spark,
        lambda text: to_local_time(parse_timestamp(text)).cast("string"),
        utc_timestamps,
    )
    assert set(local_times.values()) == {"2025-04-05 23:30:00"}


def test_parse_date_accepts_only_valid_iso_date_prefix(spark):
    valid_inputs = (
        "2023-01-02",
        " 2023-01-02 ",
        "2023-01-02 00:00:00",
        "2023-01-02Tarde",
    )
    invalid_inputs = (
        None,
        "NaT",
        "02/01/2023",
        "2023-02-30",
        "2023-01-023",
        "2023-1-2",
    )
    expected = dict.fromkeys(valid_inputs, date(2023, 1, 2)) | dict.fromkeys(
        invalid_inputs
    )
    assert apply_column_function(spark, parse_date, expected) == expected
