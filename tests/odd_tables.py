"""A small test dataset dense in edge cases: nulls, duplicates, ties and boundary timestamps.

All data is synthetic, including the truncated and corrupted responses. Values are sampled from
short lists so that they collide often, and a third of the posts refer to the same location.
"""

import json
from datetime import date, datetime, timedelta, timezone
from random import Random

from sirenlog.schemas import CURATED_SCHEMA
from tests.rows import (
    make_response_body,
    make_incident,
    make_page,
    make_post,
    format_api_timestamp,
)

ACCOUNTS = ("norte", "Norte", "sur", "ñuble", "este", "costa")
PREFIXES = (
    "",
    "",
    "",
    "SALE B-1 A ",
    "salen b2 y Q-4 a ",
    "SALE A-5 A ",
    "SALEÑ A ",
    "SALE,A ",
)
INCIDENT_PHRASES = (
    *("INCENDIO", "10-0-1 Incendio –", "RESCATE", "10-2 FORESTAL", "", "🔥 EMERGENCIA"),
    *(
        "Emergencia te\u0301cnica",
        "VEHI\u0301CULO",
        "RESCATE COLAPSO CASA",
        "fuga de gas 100%",
    ),
)
PLACES = (
    "CALLE SUR 1045",
    "Straße 7",
    "AV.\xa0NORTE / ÑIRE",
    "RUTA 5 KM 10 2",
    "B-1",
    "",
)
UNITS = (
    "",
    "B-1",
    "b07 B-1 B-1",
    "Q2,RX-3",
    "B-1, Q-2 h1",
    "B-1234 W-1",
    "BX-2 Q-2 B-1",
)
URL_SUFFIXES = (
    "",
    "",
    " https://a.test",
    "\thttp://b.test\r\n",
    " https://a.test http://b.test",
)
CLOSURE_PREFIXES = ("", "", "", "", "CONTROLADO: ", "Falso Aviso: ", "SIN LESIONADOS ")
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "nan",
    "https://c.test",
    "SALE B-1",
    "\u3000x\xa0",
    "a " * 9000 + "B7",
)

# Both DST transitions in Santiago, a year boundary, and the day on which a refresh starts.
START_TIMES = tuple(
    datetime(*datetime_args, tzinfo=timezone.utc)
    for datetime_args in (
        (2024, 9, 8, 2),
        (2025, 4, 6, 1),
        (2025, 1, 1, 1),
        (2025, 5, 31, 22),
    )
)
DELAYS = (0, 0, 1, 900, 3599, 3600, 3601, 7200, 7201, 10802, 86400, 100_000)
EDGE_CASE_TIMESTAMPS = (
    *(None, "", "ayer", "2025-02-30T10:15:00Z", "2025-01-15T24:00:00Z", "2025-01-15"),
    *(
        " 2025-01-15T01:00:00Z",
        "2025-01-01 01:00:00",
        "2024-12-31T22:00:00.999999999999-03:00",
    ),
)

INCIDENT_TYPES = (
    "Incendio",
    "Incendio forestal",
    "Incidente",
    "incendio",
    "Fuga de gas",
    "",
    None,
)
LOCATIONS = (
    *(
        "SUR 12, Chile",
        "Sur 12, Chile",
        "SURR 12, Chile",
        "SURRA 12, Chile",
        "SUR 13, Chile",
    ),
    *(
        "SU 12, Chile",
        "SÚR 12, Chile",
        "S🔥R 12, Chile",
        "Straße",
        "STRASSE",
        "A",
        "",
        "nan",
        None,
    ),
)
UNIT_LISTS = ("B-1", "B-1, B-2, Q-1", "1-2", " RX-3 ,, b-1", "", "NaN", None)
CELL_TEXTS = (
    "uno",
    " uno ",
    'dos, "tres"\\',
    "línea\nnueva\r\n",
    "=1+1",
    "",
    "NaT",
    None,
)
DAYS = (
    None,
    *(date(2022, 12, 31) + timedelta(n) for n in (0, 1, 2, 31, 32, 63, 365, 366, 400)),
)
RUN_TIMESTAMPS = ("10", "9", "20230501T084229Z", "20230501T090729Z")
DATE_CELLS = (
    "2023-01-01",
    " 2023-01-02 ",
    "2023-01-01 00:00",
    "01/02/2023",
    "2023-02-30",
    "NaT",
)
HEADER_NAMES = (
    *CURATED_SCHEMA.names,
    "text_clean",
    "text",
    "tweet_id",
    "id",
    "created_at",
    "Username",
)

EDGE_CASE_BODIES = (
    *(
        None,
        "",
        "<html></html>",
        "null",
        "[]",
        "7",
        "{}",
        '{"data": null}',
        '\n{"data": []} ',
    ),
    *('{"data": [{"id": "1"}', '{"data": [{"id": "1"}]} x', '{"data": []}{"data": []}'),
    *(
        "{'data': []}",
        '{"data": [{}, {"id": "007"}, {"id": "99999999999999999999"}], "meta": {}}',
    ),
)
KEYWORDS = (
    "",
    "sur",
    "SUR",
    "CALLE SUR",
    "100%",
    "_",
    ".",
    "ß",
    "gas ",
    "(x)",
    "vehículo",
    "uno",
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    incidents = [_random_incident(rng) for _ in range(500)]
    run_rows = [
        {**rng.choice(incidents), **_random_parsed_fields(rng)} for _ in range(900)
    ]
    new_incidents = [
        make_incident(ubicacion="Nueva"),
        make_incident(None, ubicacion="NUEVA", fecha=None),
    ]
    return {
        "raw_posts": _add_duplicates([_random_post(rng) for _ in range(700)]),
        "api_pages": [_random_page(rng, page_id) for page_id in range(160)],
        "account_profiles": [
            {
                "source_username": account,
                "id": "7",
                "username": account.upper(),
                "verified": False,
            }
            for account in (*ACCOUNTS[:3], "callado")
        ],
        "normalised_rows": _add_duplicates(run_rows[:100] + new_incidents),
        "curated_runs": _add_duplicates(
            [{**row, "run_ts": rng.choice(RUN_TIMESTAMPS)} for row in run_rows]
        ),
        "sheet_rows": [
            _random_sheet_row(rng, 3 * n + 1, rng.choice(run_rows)) for n in range(300)
        ],
        "stage_files": [_random_stage_file(rng, file_id) for file_id in range(120)],
        "post_reviews": [
            {
                "review_id": review_id,
                "tweet_id": str(rng.randrange(300)),
                "reviewed_at": rng.choice(START_TIMES),
                "label": rng.choice(INCIDENT_TYPES),
            }
            for review_id in range(400)
        ],
        "class_rules": [
            {
                "rule_id": -n,
                "priority": rng.randrange(3),
                "keyword": keyword,
                "label": f"Tipo {n}",
            }
            for n, keyword in enumerate(KEYWORDS)
        ],
    }


def _add_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::4] + rows[:1] * (len(rows) // 2)


def _random_text(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_TEXTS)
    description = rng.choice(
        [f"{rng.choice(INCIDENT_PHRASES)} {rng.choice(PLACES)}"] * 2 + [PLACES[0]]
    )
    prefix = rng.choice(CLOSURE_PREFIXES) or rng.choice(PREFIXES)
    return f"{prefix}{description}  {rng.choice(UNITS)}{rng.choice(URL_SUFFIXES)}"


def _random_post(rng: Random) -> dict:
    start = rng.choice(START_TIMES)
    created_at = (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.15
        else format_api_timestamp(rng.choice(DELAYS), start)
    )
    return make_post(
        rng.choice([None, ""]) if rng.random() < 0.05 else str(rng.randrange(600)),
        _random_text(rng),
        author_id=rng.choice(["7", "10", None]),
        username=rng.choice(["norte", "norte", "sur", "", None]),
        name=rng.choice(["Central", "Central", "🔥", "Ａ", None]),
        verified=rng.choice([True, False, None]),
        created_at=created_at,
        ingest_ts=format_api_timestamp(
            rng.choice(DELAYS), rng.choice([start, start, START_TIMES[-1]])
        ),
        source_username=rng.choice(ACCOUNTS),
    )


def _random_page(rng: Random, page_id: int) -> dict:
    posts = [_random_post(rng) for _ in range(rng.randrange(4))]
    users = [
        {
            "id": rng.choice(["7", "10", None]),
            "username": name,
            "name": rng.choice([name, None]),
        }
        for name in rng.sample(ACCOUNTS, rng.randrange(4))
    ]
    valid_body = json.dumps(
        json.loads(make_response_body(*posts, users=users or None)),
        indent=rng.choice([None, 1]),
    )
    return make_page(
        page_id,
        EDGE_CASE_BODIES[page_id] if page_id < len(EDGE_CASE_BODIES) else valid_body,
        source_username=rng.choice(ACCOUNTS),
        fetched_at=rng.choice(START_TIMES)
        + timedelta(seconds=rng.choice(DELAYS) + 0.9),
        max_results=rng.choice([1, 2]),
        http_status=(
            429 if page_id >= len(EDGE_CASE_BODIES) and rng.random() < 0.2 else 200
        ),
    )


def _random_parsed_fields(rng: Random) -> dict:
    return {
        "tipo_incidente": rng.choice(INCIDENT_TYPES),
        "unidades": rng.choice(UNIT_LISTS),
    }


def _random_incident(rng: Random) -> dict:
    return make_incident(
        rng.choice(CELL_TEXTS),
        fecha=rng.choice(DAYS),
        username=rng.choice(["norte", "norte", "sur", " sur", None]),
        ubicacion=rng.choice(LOCATIONS),
    )


def _random_sheet_row(rng: Random, row_no: int, row: dict) -> dict:
    iso_date = row["fecha"] and row["fecha"].isoformat()
    return {
        **row,
        "row_no": row_no,
        "fecha": rng.choice([iso_date] * 12 + [*DATE_CELLS]),
    }


def _random_stage_file(rng: Random, file_id: int) -> dict:
    header = rng.choices([*HEADER_NAMES, None], k=rng.randrange(7))
    header += rng.choice([[], ["fecha"], CURATED_SCHEMA.names])
    values_by_column = {
        "fecha": [*DATE_CELLS, None],
        "created_at": [format_api_timestamp(), *EDGE_CASE_TIMESTAMPS],
    }

    def random_row() -> list | None:
        cells = [
            rng.choice(values_by_column.get(name, ["a", "", None])) for name in header
        ]
        return rng.choice([cells, cells, cells, cells[:-1], None])

    rows = [random_row() for _ in range(rng.choice([0, 1, 5, 30]))]
    return {
        "file_id": file_id,
        "file_name": "etapa.xlsx",
        "header": header,
        "cells": rows,
    }
