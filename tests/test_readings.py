"""Tests for parsing fields from post text, using synthetic inputs and hand-computed results."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sirenlog.functions.text import clean, to_single_line
from sirenlog.functions.units import describe_kind, unit_kind
from sirenlog.plans.readings import with_parsed_fields
from sirenlog.rules import (
    LEGACY_RULES,
    RADIO_CODE_PATTERN,
    STANDARD_RULES,
    ExtractionRules,
)
from sirenlog.schemas import POST_SCHEMA
from tests.rows import apply_column_function, make_df, make_post

DEFAULT_PARSING_CASES = {
    "text_clean": {
        "uno https://x.test/a dos": "uno dos",
        "HTTPS://x.test http:// queda": "HTTPS://x.test http:// queda",
        "a – b — c − d": "a - b - c - d",
        " a\t\r\n b\x0bc  d ": "a b c d",
        "a\xa0b": "a\xa0b",
        "https://x.test": "",
        None: None,
    },
    "text_core": {
        "SALE B-1 A FUGA DE GAS": "FUGA DE GAS",
        "salen b1 y b2 a casa a medias": "casa a medias",
        "SALE A-5 A CASA": "CASA",
        "SALE COMPAÑÍA B-1 A CASA": "CASA",
        "SALE B-1": "SALE B-1",
        "SALERO A CASA": "SALERO A CASA",
        "YA SALE B-1 A CASA": "YA SALE B-1 A CASA",
        None: None,
    },
    "tipo_incidente": {
        "hazmat por fuga de gas": "Fuga de gas",
        "PELIGRO DE DERRUMBE": "Materiales peligrosos",
        "RESCATE POR DERRUMBE": "Derrumbe / Colapso",
        "EMERGENCIA TECNICA Y RESCATE": "Emergencia tecnica",
        "ATENCION MEDICA EN VEHICULO": "Rescate / Atencion medica",
        "VEHICULO EN PASTIZAL": "Incendio vehicular",
        "MATORRAL JUNTO A CASA": "Incendio forestal",
        "INCENDIO EN CASABLANCA": "Incendio estructural",
        "INCENDIO": "Incendio",
        "EMERGENCIA TÉCNICA": "Incidente",
        "SALE RESCATE A SUR 12": "Incidente",
        None: "Incidente",
    },
    "unidades": {
        "CASA B12": "B-12",
        "br-3 b07 BR-3": "BR-3, B-07, BR-3",
        "CASA B-1,": "",
        "B-1234 W-1 B- AB-1": "",
        "SALE B-1 A FUGA DE GAS": "",
        "SALE B-1": "B-1",
        None: "",
    },
    "ubicacion": {
        "SALE Q-1 A 10-2 INCENDIO FORESTAL Ruta Sur b12": "Ruta Sur b12, Chile",
        "CALLE 1045": "CALLE, Chile",
        "10-2 B-1": "B-1, Chile",
        "Contraincendios": "Contra s, Chile",
        "b1": None,
        "INCENDIO FORESTAL": None,
        None: None,
    },
    "place": {
        "10-0-1 Incendio - Calle Sur 1045, B-1": "CALLE SUR 1045",
        "SALE Q2 A CALLE SUR 1045": "CALLE SUR 1045",
        "🔥 straße ñ 10-1-2-3,,Incendios": "STRASSE 10-1-2-3 INCENDIOS",
        "10-2 B-1,Q2": None,
        "": None,
        None: None,
    },
    "codes": {"salen b2 y Q-4 a rescate B-2,R1": ["B-2", "Q-4", "R-1"], "CASA": []},
    "is_dispatch": {"sale b2 a casa": True, "SALE B-2": False, None: False},
}

ACCENT_FOLDING_RULES = ExtractionRules(fold_accents=True)
RULE_OPTION_CASES = [
    (
        ACCENT_FOLDING_RULES,
        "tipo_incidente",
        "Emergencia técnica",
        "Emergencia tecnica",
    ),
    (
        ACCENT_FOLDING_RULES,
        "tipo_incidente",
        "VEHI\N{COMBINING ACUTE ACCENT}CULO",
        "Incendio vehicular",
    ),
    (
        ExtractionRules(units_from_dispatch_prefix=True),
        "unidades",
        "SALE B1 A CASA Q-2",
        "B-1, Q-2",
    ),
    (
        ExtractionRules(units_out_of_location=True),
        "ubicacion",
        "Ruta Sur b12",
        "Ruta Sur, Chile",
    ),
    (
        ExtractionRules(location_noise=RADIO_CODE_PATTERN),
        "ubicacion",
        "10-2 CALLE 1045",
        "CALLE 1045, Chile",
    ),
    (ExtractionRules(location_suffix=", Perú"), "ubicacion", "SUR 12", "SUR 12, Perú"),
    (
        ExtractionRules(type_keywords={"Abejas": ("PANAL",)}),
        "tipo_incidente",
        "panal en casa",
        "Abejas",
    ),
    (
        ExtractionRules(unit_kinds={"HELI": "Helicóptero"}),
        "unidades",
        "HELI2 B-1",
        "HELI-2",
    ),
    (LEGACY_RULES, "unidades", "B12 Q-1", "1-2, Q-1"),
]


def read(spark, column_name, texts, rules=STANDARD_RULES):
    posts_df = make_df(spark, POST_SCHEMA, [make_post("1", text) for text in texts])
    return dict(
        with_parsed_fields(posts_df, rules).select("text", column_name).collect()
    )


@pytest.mark.parametrize("name", DEFAULT_PARSING_CASES)
def test_parses_fields_with_default_rules(spark, name):
    assert read(spark, name, DEFAULT_PARSING_CASES[name]) == DEFAULT_PARSING_CASES[name]


@pytest.mark.parametrize(("rules", "name", "text", "wanted"), RULE_OPTION_CASES)
def test_parses_fields_with_custom_rules(spark, rules, name, text, wanted):
    assert read(spark, name, [text], rules) == {text: wanted}


def test_parses_long_text_without_truncation(spark):
    text = "SALE " + "muy  lejos " * 20_000 + "A " + "y " * 20_000 + "DERRUMBE Q7"
    row = with_parsed_fields(
        make_df(spark, POST_SCHEMA, [make_post("1", text)])
    ).first()
    assert (row.tipo_incidente, row.unidades) == ("Derrumbe / Colapso", "Q-7")
    assert row.place == "Y " * 20_000 + "DERRUMBE"


def test_to_single_line_replaces_newlines_and_nulls(spark):
    expected = {None: "", "a\nb\r\nc": "a b\r c", "\xa0\t a \N{EM SPACE}\n": "a"}
    assert apply_column_function(spark, to_single_line, expected) == expected


def test_looks_up_unit_description_by_code_prefix(spark):
    expected = {
        "BR-3": "Brigada de Rescate",
        "B-1": "Carro Bomba",
        "1-2": None,
        "W-1": None,
    }
    assert (
        apply_column_function(
            spark, lambda code: describe_kind(unit_kind(code)), expected
        )
        == expected
    )


TEXT_FRAGMENTS = st.sampled_from(
    [*"a –—−\t\n\r\x0c\xa0🔥", "http://", "https://", "http"]
)


@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=30))
def test_clean_matches_python_reference_and_is_idempotent(spark, texts):
    def reference_clean(text):
        without_urls = re.sub(r"https?://\S+", "", text, flags=re.ASCII)
        return " ".join(
            re.findall(r"\S+", re.sub("[–—−]", "-", without_urls), flags=re.ASCII)
        )

    expected = {text: reference_clean(text) for text in texts}
    expected |= {text: text for text in expected.values()}
    assert apply_column_function(spark, clean, expected) == expected
