"""Tests that addresses built from synthetic components parse back into the same components."""

from itertools import product

from sirenlog.plans.addresses import extract_addresses
from sirenlog.plans.queries import address_parts
from sirenlog.plans.sql import CURRENT_POSTS
from sirenlog.schemas import POST_SCHEMA
from tests.compare import fetch_sql_rows
from tests.rows import make_df, make_post

ADDRESSES = {
    "CALLE SUR 1045": ("CALLE SUR", "1045", None),
    "AV. LOS ÑIRES N° 12": ("AVENIDA LOS ÑIRES", "12", None),
    "PASAJE 21 DE MAYO 7": ("PASAJE 21 DE MAYO", "7", None),
    "MAITÉN 220": ("MAITÉN", "220", None),
    "CAMINO\xa0EL ALBA 3": ("CAMINO EL ALBA", "3", None),
    "SAN LUIS / AV. NORTE": ("SAN LUIS", None, "AVENIDA NORTE"),
    "CALLE SUR ESQUINA MAITÉN": ("CALLE SUR", None, "MAITÉN"),
    "RUTA G-21 KM 76": ("RUTA G-21", "KM 76", None),
}
TOWNS = (None, "ÑUÑOA", "PUERTO NUEVO")
POST_TEMPLATES = (
    "{}",
    "🔥 10-0-1 FUEGO EN BODEGA {} B-1 RX2 https://x.test/a",
    "SALEN B-1 Y Q2 A QUEMA DE PASTIZALES – {}",
    "10 4 1, CHOQUE CON ATRAPADOS, {}, R-1,A-2",
    "CONTROLADO: OLOR A GAS - {} - H-1",
)


def parse_addresses(spark, texts):
    posts_df = make_df(
        spark, POST_SCHEMA, [make_post(text or "", text) for text in texts]
    )
    return {row.tweet_id: row for row in extract_addresses(posts_df).collect()}


def test_address_components_round_trip_through_post_text(spark):
    expected = {}
    for template, address, town, apply_case in product(
        POST_TEMPLATES, ADDRESSES, TOWNS, (str, str.title, str.lower)
    ):
        text = template.format(apply_case(f"{address}, {town}" if town else address))
        expected[text] = (*ADDRESSES[address], town)
    assert {
        text: row[1:5] for text, row in parse_addresses(spark, expected).items()
    } == expected


def test_excludes_incident_terms_in_any_position(spark):
    expected = {
        "INCENDIO CASA 2 PISOS CALLE SUR 1045": ("CALLE SUR", "1045", None, None),
        "INCENDIO CALLE SUR 12, DOS LESIONADOS": ("CALLE SUR", "12", None, None),
        "CHOQUE SUR / NORTE PERSONA ATRAPADA B-1": ("SUR", None, "NORTE", None),
        "10-4 CHOQUE PEDRO DE VALDIVIA 1200": ("PEDRO DE VALDIVIA", "1200", None, None),
        "INCENDIO AV. NORTE CON CALLE SUR": ("AVENIDA NORTE", None, "CALLE SUR", None),
        "INCENDIO CALLE SUR 7, TRES PINOS": ("CALLE SUR", "7", None, "TRES PINOS"),
    }
    assert {
        text: row[1:5] for text, row in parse_addresses(spark, expected).items()
    } == expected


def test_learns_incident_terms_from_non_address_text_in_other_posts(spark):
    texts = [
        "GRANIZO CALLE SUR 1",
        "GRANIZO CALLE SUR 2",
        "CALLE SUR 3, LOTA GRANIZO FUERTE",
    ]
    assert parse_addresses(spark, texts)[texts[-1]].town == "LOTA"


def test_post_without_address_has_null_components(spark):
    texts = [
        None,
        "10-2 INCENDIO FORESTAL B-1",
        "Revise su estufa desde las 10:30, 100% gratis",
    ]
    assert {row[1:] for row in parse_addresses(spark, texts).values()} == {
        (None,) * 5 + (False,)
    }


def test_map_query_defaults_to_most_frequent_town_for_account(spark):
    texts = [
        "CALLE SUR 1, LOTA",
        "CALLE SUR 2, LOTA",
        "CALLE SUR 3, ARAUCO",
        "SUR / NORTE",
    ]
    parsed = parse_addresses(spark, texts)
    assert parsed["CALLE SUR 3, ARAUCO"][5:] == ("CALLE SUR 3, ARAUCO, Chile", False)
    assert parsed["SUR / NORTE"][5:] == ("SUR & NORTE, LOTA, Chile", True)


def test_most_sample_alarms_have_a_map_query(spark, supplied_dir):
    map_queries = dict(
        address_parts(spark, supplied_dir).select("tweet_id", "map_query").collect()
    )
    alarms = fetch_sql_rows(
        f"select tweet_id from {CURRENT_POSTS} where len(codes) > 0", supplied_dir
    )
    assert sum(
        map_queries[tweet_id] is not None for (tweet_id,) in alarms
    ) >= 0.95 * len(alarms)
