"""Incident location extraction from post text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
)

from sirenlog.functions.text import any_of, collapse_whitespace, whole_token
from sirenlog.functions.units import unit_pattern
from sirenlog.rules import STANDARD_RULES, ExtractionRules


def extract_location(
    core_text: Column, rules: ExtractionRules = STANDARD_RULES
) -> Column:
    """Strip radio codes and incident words and append the country; null if no text remains.

    This is the display form of the location. It preserves case and, by default, keeps unit codes
    unless the text consists of a single code.
    """
    code_pattern = unit_pattern(rules)
    unit_removal_pattern = (
        whole_token(code_pattern)
        if rules.units_out_of_location
        else rf"\A{code_pattern}\z"
    )
    without_radio_codes = regexp_replace(core_text, rules.location_noise, " ")
    location = regexp_replace(
        without_radio_codes,
        f"(?i){unit_removal_pattern}|{any_of(rules.incident_words)}",
        " ",
    )
    return concat(
        nullif(collapse_whitespace(location), lit("")), lit(rules.location_suffix)
    )


def build_place_key(
    upper_text: Column, rules: ExtractionRules = STANDARD_RULES
) -> Column:
    """Build the key used to match posts about the same incident; null if no text remains.

    Only whole tokens are removed: unit codes, radio codes, incident words, and punctuation or emoji.
    This preserves house numbers and gives an alarm and its reinforcements the same key.
    """
    noise_patterns = (
        unit_pattern(rules),
        rules.radio_code,
        any_of(rules.incident_words),
        "[^ A-Za-z0-9]*+",
    )
    space = lit(" ")
    padded_text = concat(space, replace(upper_text, lit(","), space), space)
    return nullif(
        trim(regexp_replace(padded_text, f" (?:{'|'.join(noise_patterns)})(?= )", "")),
        lit(""),
    )


def radio_code(core_text: Column, rules: ExtractionRules = STANDARD_RULES) -> Column:
    """Return the first token that fully matches the radio code pattern, or null."""
    return regexp_substr(core_text, lit(whole_token(rules.radio_code)))
