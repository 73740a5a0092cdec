"""Text cleaning functions for posts."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# Unicode whitespace characters.
_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# The URL pattern, and the dashes normalised to a hyphen: en dash, em dash and minus sign.
_LINK = r"https?://\S+"
_DASHES = "–—−"

# Any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"

# Matches "SALE B-1 A " or "SALEN B-1 Y Q-2 A ". Word boundaries are explicit because \b handles
# accented letters differently across Java versions.
_WORD_CHAR = r"[\p{L}\p{Mn}\p{Nd}_]"
_DISPATCH_PREFIX = rf"(?is)\ASALEN?(?!{_WORD_CHAR}).*?(?!{_WORD_CHAR}).A "


def any_of(literals: Iterable[str]) -> str:
    """Build a regex alternation of the escaped `literals`. It never matches if there are none."""
    return f"(?:{'|'.join(map(re.escape, literals)) or '(?!)'})"


def whole_token(pattern: str, separators: str = " ,") -> str:
    """Build a regex that matches `pattern` only as a whole token delimited by `separators`."""
    return f"(?<![^{separators}])(?:{pattern})(?![^{separators}])"


def to_single_line(text: Column) -> Column:
    """Normalise `text` for the raw stage: replace line feeds and trim. Null becomes empty."""
    single_line = replace(coalesce(text, lit("")), lit("\n"), lit(" "))
    return btrim(single_line, lit(_WHITE_SPACE))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def clean(text: Column) -> Column:
    """Remove URLs, normalise dashes to hyphens and collapse whitespace."""
    text = regexp_replace(text, _LINK, "")
    for dash in _DASHES:
        text = replace(text, lit(dash), lit("-"))
    return collapse_whitespace(text)


def extract_links(text: Column) -> Column:
    """Extract the distinct URLs that `clean` removes from `text`."""
    return array_distinct(regexp_extract_all(text, lit(_LINK), 0))


def strip_dispatch_prefix(clean_text: Column) -> Column:
    """Remove the leading "SALE ... A " from a reinforcement post. Other texts are unchanged."""
    may_have_prefix = clean_text.startswith("S") | clean_text.startswith("s")
    stripped = regexp_replace(clean_text, _DISPATCH_PREFIX, "")
    return when(may_have_prefix, stripped).otherwise(clean_text)


def has_dispatch_prefix(clean_text: Column) -> Column:
    """Return whether the post dispatches units to an incident, or false for null."""
    return coalesce(clean_text.rlike(_DISPATCH_PREFIX), lit(False))


def fold_accents(upper_text: Column) -> Column:
    """Remove Spanish accents, composed or decomposed, from upper-case text."""
    return translate(
        regexp_replace(upper_text, r"[\u0300-\u036f]", ""), "ÁÉÍÓÚÜÑ", "AEIOUUN"
    )


def words(text: Column, min_letters: int) -> Column:
    """Extract the distinct words of at least `min_letters` letters from `text`."""
    return array_distinct(
        regexp_extract_all(text, lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    )
