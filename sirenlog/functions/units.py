"""Functions for extracting unit codes such as B-12 from posts and looking up their descriptions."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    create_map,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    try_element_at,
)

from sirenlog.functions.text import any_of, whole_token
from sirenlog.rules import STANDARD_RULES, ExtractionRules

SEPARATOR = ", "


def unit_pattern(rules: ExtractionRules = STANDARD_RULES) -> str:
    """Build a regex for a unit code: a known kind, an optional dash and up to three digits."""
    # The lookahead for a dash or digit rejects most words before they are compared with every kind.
    max_kind_length = max(map(len, rules.unit_kinds), default=1)
    return f"(?=.{{1,{max_kind_length}}}[-0-9]){any_of(rules.unit_kinds)}-?[0-9]{{1,3}}"


def _extract_raw_codes(
    upper_text: Column, separators: str, rules: ExtractionRules
) -> Column:
    codes = regexp_extract_all(
        upper_text, lit(whole_token(unit_pattern(rules), separators)), 0
    )
    return concat_ws(SEPARATOR, codes)


def _insert_dashes(unit_list: Column) -> Column:
    return regexp_replace(unit_list, "(?<=[A-Z])(?=[0-9])", "-")


def extract_unit_list(
    upper_text: Column, rules: ExtractionRules = STANDARD_RULES
) -> Column:
    """Extract space-delimited codes as a string like "B-12, Q-1", keeping order and duplicates."""
    unit_list = _extract_raw_codes(upper_text, " ", rules)
    if rules.legacy_unit_form:
        return regexp_replace(unit_list, "[A-Z]+[0-9]+", "1-2")
    return _insert_dashes(unit_list)


def extract_dispatched_codes(
    upper_text: Column, rules: ExtractionRules = STANDARD_RULES
) -> Column:
    """Extract an array of distinct space- or comma-delimited codes, ordered by first occurrence."""
    return array_distinct(
        split_units(_insert_dashes(_extract_raw_codes(upper_text, " ,", rules)))
    )


def split_units(unit_list: Column) -> Column:
    """Split a comma-separated list into trimmed items, dropping blank ones."""
    return regexp_extract_all(unit_list, lit("[^ ,](?:[^,]*[^ ,])?"), 0)


def unit_kind(code: Column) -> Column:
    """Return the upper-case prefix of a unit code, which may be empty."""
    return regexp_extract(code, r"\A[A-Z]*", 0)


def describe_kind(kind: Column, rules: ExtractionRules = STANDARD_RULES) -> Column:
    """Look up the description of a unit kind. Returns null for an unknown kind."""
    entries = map(lit, chain.from_iterable(rules.unit_kinds.items()))
    return try_element_at(create_map(*entries), kind)
