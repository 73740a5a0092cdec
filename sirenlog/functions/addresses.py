"""Address extraction and parsing for post text.

Addresses are matched by pattern: a route with a kilometre marker, or a street with a house number
or cross street, optionally followed by a comma and a town.

The start of a street name is unambiguous after a street type such as CALLE or after a separator.
Otherwise the name is assumed to be one word with any leading articles and titles, or two words
joined by DE. An address with a street type takes precedence over one without, regardless of their
positions in the text.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
)

from sirenlog.functions.text import any_of

STREET_TYPES = ("AVENIDA", "CALLE", "CAMINO", "PASAJE", "CARRETERA", "AUTOPISTA")
ABBREVIATIONS = {"AVDA": "AVENIDA", "AV": "AVENIDA", "PSJE": "PASAJE", "PJE": "PASAJE"}
NAME_PREFIXES = ("EL", "LA", "LO", "LOS", "LAS", "SAN", "SANTA", "SANTO", "GENERAL")

# Words after which a number is a time or an amount, not a house number.
NAME_STOPWORDS = (
    "AL",
    "DE",
    "DEL",
    "EN",
    "CON",
    "POR",
    "DESDE",
    "HASTA",
    "KM",
    *NAME_PREFIXES,
)

# An alphabetic word that is not the prefix of a unit code such as B-1.
_WORD = r"\p{L}[\p{L}\p{M}']*+(?!-?[0-9])"

# Street names can be dates, such as 21 DE MAYO.
_DAY_PREFIX = "[0-9]{1,2} DE "

_NAME = f"(?:{_DAY_PREFIX})?{_WORD}(?: (?!ESQUINA |CON ){_WORD}){{0,3}}"
_STREET_TYPE = rf"{any_of((*STREET_TYPES, *ABBREVIATIONS))}(?:\. ?| )"
_ROUTE = "RUTA [A-Z]?-?[0-9]+"
_INTERSECTION_SEPARATOR = f"(?: ?/ ?| ESQUINA | CON (?={_STREET_TYPE}|{_ROUTE}))"
_NUMBER = (
    rf"(?:KM |N[°º] ?|#)?(?!{_DAY_PREFIX})[0-9]{{1,5}}(?![\p{{L}}0-9%:-]|[.,][0-9])"
)

_SHORT_NAME = rf"(?:{_DAY_PREFIX}|{any_of(NAME_PREFIXES)} ){{0,2}}(?!{any_of(NAME_STOPWORDS)} )(?=\S\S){_WORD}"
_SEPARATED_NAME = rf"(?<=[\p{{L}}\p{{M}}](?:,| -) )(?:{_WORD} ){{1,2}}{_SHORT_NAME}"
_BARE_STREET = f"(?:{_SEPARATED_NAME}|(?:{_WORD} DEL? )?{_SHORT_NAME})"
_CROSS_STREET = f"{_INTERSECTION_SEPARATOR}(?:{_ROUTE}|(?:{_STREET_TYPE})?{_NAME})"
_NUMBER_OR_CROSS_STREET = f"(?: {_NUMBER}|{_CROSS_STREET})"
_TYPED_STREET = (
    f"(?:{_ROUTE}|{_STREET_TYPE}{_NAME}){_NUMBER_OR_CROSS_STREET}|{_ROUTE}|{_STREET_TYPE}{_SHORT_NAME}"
    f"|{_BARE_STREET}(?={_INTERSECTION_SEPARATOR}(?:{_STREET_TYPE}|{_ROUTE})){_CROSS_STREET}"
)
_START = r"(?<![\p{L}\p{M}0-9-])"
_TOWN = f"(?:, {_NAME})?"
_TYPED_ADDRESS = f"{_START}(?:{_TYPED_STREET}){_TOWN}"
_ADDRESS = f"{_START}(?:{_TYPED_STREET}|{_BARE_STREET}{_NUMBER_OR_CROSS_STREET}){_TOWN}"

# Mutual-aid dispatches name only the destination town.
_MUTUAL_AID_TOWN = f"(?<=APOYO EN ){_NAME}"


def _normalise_spaces(upper_text: Column) -> Column:
    return regexp_replace(upper_text, r" ?\xA0[ \xA0]*", " ")


def extract_address(upper_text: Column) -> Column:
    """Extract the normalised address from cleaned upper-case text, or null if there is none."""
    normalised_text = _normalise_spaces(upper_text)
    town_only = concat(lit(", "), regexp_substr(normalised_text, lit(_MUTUAL_AID_TOWN)))
    matches = (
        regexp_substr(normalised_text, lit(pattern))
        for pattern in (_TYPED_ADDRESS, _ADDRESS)
    )
    return _normalise_address(coalesce(*matches, town_only))


def _normalise_address(address: Column) -> Column:
    """Expand abbreviations and convert Spanish accented letters to their composed (NFC) form."""
    for abbreviation, expansion in ABBREVIATIONS.items():
        address = regexp_replace(
            address, rf"(?<![^ /]){abbreviation}(?:\. ?| )", f"{expansion} "
        )
    for letter in "ÁÉÍÓÚÜÑ":
        address = replace(
            address, lit(unicodedata.normalize("NFD", letter)), lit(letter)
        )
    return address


def parse_address_fields(address: Column) -> dict[str, Column]:
    """Parse an extracted address into nullable `street`, `number`, `cross_street` and `town`."""
    patterns = {
        "street": rf"\A({_ROUTE}|[^,]*?)(?: {_NUMBER}|{_INTERSECTION_SEPARATOR}|,|\z)",
        "number": r"(?<!RUTA) (?:N[°º] ?|#)?((?:KM )?[0-9]+)(?:,|\z)",
        "cross_street": f"{_INTERSECTION_SEPARATOR}([^,]+)",
        "town": ", (.+)",
    }
    return {
        name: nullif(regexp_extract(address, pattern, 1), lit(""))
        for name, pattern in patterns.items()
    }


def remove_addresses(upper_text: Column) -> Column:
    """Replace each address in cleaned upper-case text with a space."""
    return regexp_replace(
        _normalise_spaces(upper_text), f"{_ADDRESS}|{_MUTUAL_AID_TOWN}", " "
    )
