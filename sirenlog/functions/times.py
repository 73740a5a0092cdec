"""Timestamp parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    ltrim,
    substring,
    timestamp_add,
    translate,
    unix_seconds,
    when,
)

from sirenlog.rules import DEFAULT_ZONE

HOUR = 3600
DAY = 24 * HOUR

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ZONE = "(?:Z|[+-][0-9]{2}:[0-9]{2})?"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp such as 2025-01-15T01:00:00.000Z, truncating it to whole seconds.

    The separator is T or a space, fractional seconds are optional, and the zone is Z, an offset, or
    omitted for UTC. Returns null for any other format and for invalid dates or times.
    """
    offset = when(substring(text, -6, 1).isin("+", "-"), substring(text, -6, 6))
    with_offset = concat(substring(text, 1, 19), offset.otherwise("Z"))
    return when(
        text.rlike(rf"\A{_DATE}[T ]{_TIME}{_ZONE}\z"), with_offset.try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, optionally followed by a time. Returns null for other input."""
    date_part = substring(ltrim(text), 1, 10)
    return when(text.rlike(rf"\A *{_DATE}(?:[T ]|\z)"), date_part.try_cast("date"))


def to_local_time(instant: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Convert `instant` to the local time in `zone`, as a `timestamp_ntz`."""
    seconds = unix_seconds(from_utc_timestamp(instant, zone))
    return timestamp_add("SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz"))


def to_local_date(instant: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Convert `instant` to the local date in `zone`, accounting for daylight saving time."""
    seconds = unix_seconds(from_utc_timestamp(instant, zone))
    return date_from_unix_date(floor(seconds / DAY).cast("int"))


def format_utc_timestamp(instant: Column) -> Column:
    """Format `instant` as yyyy-MM-ddTHH:mm:ssZ."""
    return concat(
        translate(to_local_time(instant, "UTC").cast("string"), " ", "T"), lit("Z")
    )
