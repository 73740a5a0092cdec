"""Detection of personal data (PII) and credentials in a single text.

Each mention has a normalised `value` that is the same for every spelling of its entity, such as
the digits of a phone number or a lower-cased address.
"""

from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import datetime
from ipaddress import ip_address
from typing import NamedTuple

import regex

from sirenlog.llm.names import FAMILY, FEMALE, MALE, SCRIPTS, TITLES


class Mention(NamedTuple):
    """An entity spanning the character offsets `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def detect_date_format(found: str) -> str | None:
    """Return the first format that parses `found`, or None. Day-first wins over month-first."""
    for date_format in ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y"):
        with suppress(ValueError):
            datetime.strptime(found, date_format)
            return date_format
    return None


def _normalise_date(found: str) -> str | None:
    date_format = detect_date_format(found)
    return date_format and datetime.strptime(found, date_format).date().isoformat()


def _strip_non_alphanumeric(found: str) -> str:
    return "".join(filter(str.isalnum, found))


def _make_validator(is_valid: Callable[[str], bool]) -> Callable[[str], str | None]:
    return lambda found: (
        _strip_non_alphanumeric(found)
        if is_valid(_strip_non_alphanumeric(found))
        else None
    )


def _is_valid_card(digits: str) -> bool:
    return bool(regex.fullmatch(_CARD_ISSUERS, digits)) and luhn_remainder(digits) == 0


def _normalise_ip_address(found: str) -> str | None:
    try:
        return str(ip_address(found))
    except ValueError:
        return None


# Issuer prefixes and card number lengths of the major card networks.
_CARD_ISSUERS = (
    r"4.{12}(...){0,2}|(5[1-5].|22[2-9]|2[3-6].|27[0-2]|35[2-8]).{13}|3[47].{13}|3[068].{12}"
    r"|(6011|64[4-9].|6[25]..).{12,15}"
)
_SECRET_KEYWORDS = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
)
_KEY_PREFIXES = r"gh[pousr]_|xox[abprs]-|sk-|[sr]k_live_|AIza|Bearer "
_BIRTH_KEYWORDS = (
    r"(?i:born(?: on)?|date of birth|birth ?date|dob|geboren am|geburtsdatum|née? le"
    r"|date de naissance|nacid[ao] el|fecha de nacimiento)"
)
# Street types, keyed by language because their position in an address varies.
STREET_WORDS = {
    "en": "Street|Avenue|Road|Lane|Boulevard",
    "es": "Calle|Avenida|Pasaje",
    "fr": "rue|avenue|boulevard|impasse",
    "de": "straße|strasse|gasse|allee",
}
STREET_PARTICLES = "de la|de los|de las|del|des|de|du"
_SECRET_CHAR = r"""[^\s\p{C}"'`,;&<>]"""
_YEAR = "(?:19|20)[0-9]{2}"
_HOUSE = "[1-9][0-9]{0,4}"
_CAPITALISED = r"\p{Lu}\p{Ll}{2,30}"
_STREET_NAME = rf"(?:(?:{STREET_PARTICLES}) )?{_CAPITALISED}"
_STREET_NAME += rf"(?: {_STREET_NAME}){{0,2}}"

# Text before \K, such as a key prefix or a country code, is only context and is not replaced.
_EMAIL = r"(?<![\w.%+-])[.%+-]*+\K[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}"
_CLOUD_KEY = r"\b(?:AKIA|ASIA)\K[A-Z0-9]{16}\b"
_PREFIXED_KEY = rf"(?a)\b(?:{_KEY_PREFIXES})\K[\w.-]{{19,}}\w"
_ASSIGNED_SECRET = (
    rf"""{_SECRET_KEYWORDS}["']? *(?:= *["']?|: *["']|: *(?={_SECRET_CHAR}{{0,64}}[0-9]))"""
    rf"\K{_SECRET_CHAR}{{5,}}[A-Za-z0-9]"
)
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{1,4}){1,6})"
_CARD = r"[2-6]\d{3}(?:\d{9,15}|([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{4,5})"
_SSN = r"[0-8]\d\d-\d\d-\d{4}"
_IPV4 = r"(?:\d{1,3}\.){3}\d{1,3}"
_IPV6 = r"(?ai)(?<![\w:])(?=[a-f:]{0,38}\d)[\da-f]{4}(?:::?[\da-f]{1,4}){1,7}\b"
_AMERICAN_PHONE = r"(?:\+1[ .-]?\K\(?\d{3}\)?[ .-]?\d{3}[ .-]?|\(\d{3}\) ?\d{3}[ .-]|\d{3}([.-])\d{3}\1)\d{4}"
_INTERNATIONAL_PHONE = r"\+(?:\d{1,3}[ .-]|\d\d)\K\(?\d(?:(?:[ .-]|\) ?| \()?\d){6,12}"
_DATE = f"{_YEAR}(?:-[0-9][0-9]){{2}}|(?:[0-9][0-9][./]){{2}}{_YEAR}"
_BIRTH_DATE = rf"\b{_BIRTH_KEYWORDS}:? +\K(?:{_DATE})\b"
_STREET = (
    rf"(?<![\w.,])(?:{_HOUSE} {_STREET_NAME} (?:{STREET_WORDS['en']})"
    rf"|(?:{STREET_WORDS['es']}) {_STREET_NAME},? {_HOUSE}"
    rf"|{_HOUSE},? (?:{STREET_WORDS['fr']}) {_STREET_NAME}"
    rf"|{_CAPITALISED}(?:{STREET_WORDS['de']}) {_HOUSE})\b(?![.,][0-9])"
)


def _with_number_boundaries(pattern: str) -> str:
    return rf"(?a)(?<![A-Za-z\d]|\d\.){pattern}(?![A-Za-z\d]|\.\d)"


# Each rule is (kind, pattern, normaliser). The normaliser returns the match's value, or None to
# reject it. Earlier rules take precedence when matches overlap.
_RULES = [
    (kind, regex.compile(pattern), normalise)
    for kind, pattern, normalise in (
        ("email", _EMAIL, str.lower),
        ("secret", _CLOUD_KEY, str),
        ("secret", _PREFIXED_KEY, str),
        ("secret", _ASSIGNED_SECRET, str),
        ("birth_date", _BIRTH_DATE, _normalise_date),
        (
            "iban",
            _with_number_boundaries(_IBAN),
            _make_validator(lambda iban: iban_remainder(iban) == 1),
        ),
        ("card", _with_number_boundaries(_CARD), _make_validator(_is_valid_card)),
        ("ssn", _with_number_boundaries(_SSN), _strip_non_alphanumeric),
        ("ip", _with_number_boundaries(_IPV4), _normalise_ip_address),
        ("ip", _IPV6, _normalise_ip_address),
        ("phone", _with_number_boundaries(_AMERICAN_PHONE), _strip_non_alphanumeric),
        (
            "phone",
            _with_number_boundaries(_INTERNATIONAL_PHONE),
            _strip_non_alphanumeric,
        ),
        ("street", _STREET, str.lower),
    )
]

_GIVEN_NAMES = {
    name: kind
    for script in SCRIPTS.values()
    for kind, names in ((FEMALE, script.female), (MALE, script.male))
    for name in names
}
_ANY_GIVEN_NAME = "|".join(f"{name.title()}|{name.upper()}" for name in _GIVEN_NAMES)
_ANY_TITLE = "|".join(TITLES.values())
_NAME = r"\p{Lu}(?:['’-]\p{Lu}|\p{L}){1,40}\b"
_NAME_WORD = regex.compile(rf"\b{_NAME}")
_GENDERED_TITLE = "|".join(f"(?<{kind}>{titles})" for kind, titles in TITLES.items())
_PERSON = regex.compile(
    rf"\b(?:(?:(?:{_GENDERED_TITLE}) ){{1,3}}+|(?<part>{_ANY_GIVEN_NAME}) )(?:\p{{Lu}}\. )?"
    rf"(?<part>{_NAME})(?: (?!(?:{_ANY_TITLE}) )(?<part>{_NAME}))?"
)

# Matches a superset of the texts with a mention. Simple enough for a linear-time regex engine.
PREFILTER_PATTERN = (
    rf"""@|AKIA|ASIA|{_KEY_PREFIXES}|{_SECRET_KEYWORDS}["']? *[=:]|[A-Z]{{2}}[0-9]{{2}}"""
    r"|[0-9](?:[ .()-]{0,2}[0-9]){6}|[0-9]\.[0-9]{1,3}\.[0-9]|[0-9A-Fa-f]{4}:[0-9A-Fa-f:]"
    rf"|(?:{_ANY_TITLE}|{_ANY_GIVEN_NAME}) |[0-9]/[0-9]{{2}}/[0-9]"
    + "| (?:{en})|(?:{es}) |[0-9],? (?:{fr}) |(?:{de}) [0-9]".format_map(STREET_WORDS)
)


def _find_person_names(text: str) -> Iterator[Mention]:
    """Yield every occurrence of each part of a name introduced by a title or a known given name."""
    kind_by_name: dict[str, str] = {}
    for person in _PERSON.finditer(text):
        *given_names, last_name = (part.lower() for part in person.captures("part"))
        title_kind = next((kind for kind in TITLES if person[kind]), FAMILY)
        for name, default_kind in (
            *((name, title_kind) for name in given_names),
            (last_name, FAMILY),
        ):
            kind_by_name.setdefault(name, _GIVEN_NAMES.get(name, default_kind))
    for word in _NAME_WORD.finditer(text) if kind_by_name else ():
        if (name := word[0].lower()) in kind_by_name:
            yield Mention(*word.span(), kind_by_name[name], name)


def find_mentions(text: str) -> list[Mention]:
    """Return all mentions in `text`, sorted by position and non-overlapping."""
    mentions = []
    for kind, pattern, normalise in _RULES:
        masked_parts, end = [], 0
        for match in pattern.finditer(text):
            if value := normalise(match[0]):
                mentions.append(Mention(*match.span(), kind, value))
                masked_parts += text[end : match.start()], "\0" * len(match[0])
                end = match.end()
        text = "".join([*masked_parts, text[end:]])
    return sorted([*mentions, *_find_person_names(text)])
