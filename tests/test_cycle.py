"""Tests for the operating cycle and multi-source history, with hand-computed expected results."""

from datetime import date

import pytest
from sirenlog.loads.history import write_history
from sirenlog.schemas import (
    CURATED_SCHEMA,
    NORMALISED_SCHEMA,
    PAGE_SCHEMA,
    PROFILE_SCHEMA,
)
from tests.rows import make_df, make_incident, save


def test_history_takes_incident_type_from_last_matching_source(spark, tmp_path):
    sources = {
        "old": make_df(
            spark,
            CURATED_SCHEMA,
            [make_incident("both"), make_incident("old"), make_incident("old")],
        ),
        "new": make_df(
            spark, NORMALISED_SCHEMA, [make_incident("both", tipo_incidente=None)]
        ),
    }
    result = write_history(sources, f"{tmp_path}/history")
    rows = result.rows.select(
        "texto", "tipo_incidente", "origin", "n_sources"
    ).collect()
    assert sorted(rows) == [("both", None, "new", 2), ("old", "Incendio", "old", 1)]
    assert result.counts == {
        "rows": 2,
        "in_old": 2,
        "in_new": 1,
        "from_old": 1,
        "from_new": 1,
    }
