"""Surrogate generation that preserves an entity's type, gender, script and format.

A candidate depends only on the key, the entity and the attempt number. Later attempts are longer
than the original, so an unused candidate exists even when all values of a format are taken.
"""

import hmac
import re
import string
import unicodedata
from datetime import date, timedelta
from functools import cache
from ipaddress import ip_address
from itertools import count

from sirenlog.llm.entities import (
    STREET_PARTICLES,
    STREET_WORDS,
    detect_date_format,
    iban_remainder,
    luhn_remainder,
)
from sirenlog.llm.names import FAMILY, FEMALE, GIVEN, MALE, SCRIPTS

_NAME_KINDS = (FEMALE, MALE, GIVEN, FAMILY)
_GROUPED_KINDS = ("card", "iban", "phone", "ssn")
# Preserve the leading digits that identify the card network.
_NETWORK_DIGITS = 4
# Widen the candidate space each time this many attempts have been used.
_ATTEMPTS_BEFORE_WIDENING = 21
# Dates initially shift by up to a year, and never so far that the year has fewer than four digits.
_FIRST_SHIFT_DAYS = 365
_WIDEST_SHIFT_DAYS = 300_000
# Generic street address words are preserved because they do not identify anyone.
_STREET_KEYWORD_PATTERN = re.compile(
    rf"((?:{'|'.join(STREET_WORDS.values())})\b|\b(?:{STREET_PARTICLES}) )",
    re.IGNORECASE,
)


class _KeyedRandom:
    """A pseudorandom generator reproducible only with the key: HMAC-SHA-256 in counter mode."""

    def __init__(self, key: bytes, context: str):
        self._seed = hmac.digest(key, context.encode(), "sha256")
        self._rolls = count()

    def pick(self, options):
        digest = hmac.digest(self._seed, b"%d" % next(self._rolls), "sha256")
        return options[int.from_bytes(digest[:8], "big") % len(options)]


def _get_unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


@cache
def _get_replacement_chars(sign: str) -> str:
    """Return the replacements for a character, preserving script, case and vowel/consonant class."""
    if sign in string.digits:
        return string.digits
    if not sign.isalnum():
        return sign
    if script := SCRIPTS.get(_get_unicode_script(sign)):
        base_letter = unicodedata.normalize("NFD", sign.lower())[0]
        letters = script.vowels if base_letter in script.vowels else script.consonants
        return letters.upper() if sign.isupper() else letters
    block = map(chr, range(ord(sign) & ~0x7F, (ord(sign) | 0x7F) + 1))
    script_and_category = _get_unicode_script(sign), unicodedata.category(sign)
    return "".join(
        c
        for c in block
        if (_get_unicode_script(c), unicodedata.category(c)) == script_and_category
    )


def _scramble(value: str, rng: _KeyedRandom) -> str:
    return "".join(rng.pick(_get_replacement_chars(char)) for char in value)


def _name(kind: str, value: str, attempt: int, rng: _KeyedRandom) -> str:
    """Return a real name on early attempts, then a synthetic one with a gendered suffix."""
    script = SCRIPTS.get(_get_unicode_script(value[0]))
    widening = attempt // _ATTEMPTS_BEFORE_WIDENING
    if script is None:
        return _scramble(value + value[0] * widening, rng)
    kind = rng.pick((FEMALE, MALE)) if kind == GIVEN else kind
    is_male = (
        not value.endswith(script.female_family_marks)
        if kind == FAMILY
        else kind == MALE
    )
    letter_sets = [script.consonants, script.vowels] * (2 + widening) + [
        script.consonants
    ]
    synthetic_stem = "".join(map(rng.pick, letter_sets))
    use_real_name = attempt < _ATTEMPTS_BEFORE_WIDENING // 2
    if kind == FAMILY:
        return (
            rng.pick(script.family_stems) if use_real_name else synthetic_stem
        ) + script.family_endings[is_male]
    if use_real_name:
        return rng.pick(script.male if is_male else script.female)
    return synthetic_stem + script.given_endings[is_male]


def _generate_ip_address(value: str, widening: int, rng: _KeyedRandom) -> str:
    if ":" in value or widening > 3:
        return str(ip_address(b"\x20" + bytes(rng.pick(range(256)) for _ in range(15))))
    ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
    octet_ranges = (
        range(1, 255) if widening else ranges_by_width[len(octet)]
        for octet in value.split(".")
    )
    return ".".join(str(rng.pick(octet_range)) for octet_range in octet_ranges)


def _generate_street(value: str, widening: int, rng: _KeyedRandom) -> str:
    parts = _STREET_KEYWORD_PATTERN.split(
        re.sub("[0-9]+", lambda match: match[0] + "0" * widening, value)
    )
    parts[::2] = (_scramble(part, rng) for part in parts[::2])
    return re.sub(r"\b0", rng.pick("123456789"), "".join(parts))


def _generate_birth_date(value: str, widening: int, rng: _KeyedRandom) -> str:
    max_shift_days = min(_FIRST_SHIFT_DAYS * 4**widening, _WIDEST_SHIFT_DAYS)
    return str(
        date.fromisoformat(value)
        + timedelta(rng.pick(range(-max_shift_days, max_shift_days + 1)))
    )


def _generate_secret(value: str, rng: _KeyedRandom) -> str:
    # Decimal, hexadecimal and base32 secrets keep their original alphabet.
    for char_class in ("[0-9]", "[0-9a-f]", "[0-9A-F]", "[A-Z2-7]"):
        if re.fullmatch(f"{char_class}+", value):
            alphabet = re.findall(char_class, string.printable)
            return "".join(rng.pick(alphabet) for _ in value)
    return _scramble(value, rng)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a candidate surrogate for `value`. Card numbers and IBANs get valid check digits."""
    rng = _KeyedRandom(key, f"{attempt} {value}")
    widening = attempt // _ATTEMPTS_BEFORE_WIDENING
    padded_value = value + "0" * widening
    if kind in _NAME_KINDS:
        return _name(kind, value, attempt, rng)
    if kind == "ip":
        return _generate_ip_address(value, widening, rng)
    if kind == "street":
        return _generate_street(value, widening, rng)
    if kind == "birth_date":
        return _generate_birth_date(value, widening, rng)
    if kind == "secret":
        return _generate_secret(padded_value, rng)
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_scramble('b' * widening + address, rng)}.{tld}"
    if kind == "card":
        payload = value[:_NETWORK_DIGITS] + _scramble(
            padded_value[_NETWORK_DIGITS:-1], rng
        )
        return payload + str(-luhn_remainder(payload + "0") % 10)
    if kind == "iban":
        account = _scramble(padded_value[4:], rng)
        return (
            f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        )
    return rng.pick("234578") + _scramble(padded_value[1:], rng)


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the formatting or capitalization of the original mention to its surrogate."""
    if kind == "birth_date":
        return date.fromisoformat(surrogate).strftime(detect_date_format(original))
    if kind == "street":
        word_pairs = zip(original.split(), surrogate.split())
        return " ".join(
            new.capitalize() if old.istitle() else new for old, new in word_pairs
        )
    if kind in _GROUPED_KINDS:
        chars = iter(surrogate)
        return "".join(
            [*(next(chars, "") if c.isalnum() else c for c in original), *chars]
        )
    if kind != "secret" and original.isupper():
        return surrogate.upper()
    return surrogate.title() if kind in _NAME_KINDS else surrogate
