"""End-to-end tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from sirenlog.catalogue import QUERIES
from sirenlog.cli import main
from sirenlog.schemas import PAGE_SCHEMA, PROFILE_SCHEMA, REVIEW_SCHEMA
from sirenlog.sources.tables import PATHS_FILE
from tests.compare import collect_sorted_column
from tests.rows import make_response_body, get_file_mtimes, make_page, make_post, save


@pytest.fixture
def sirenlog(spark, tmp_path):
    """Return a function that runs a CLI command and returns its exit code.

    In the command, @ expands to a temporary directory seeded with landing data.
    """
    save(
        tmp_path / "landing/1.parquet",
        PAGE_SCHEMA,
        [make_page(1, make_response_body(make_post("1", "PANAL SUR 12 b1")))],
    )
    save(tmp_path / "profiles", PROFILE_SCHEMA, [])
    return lambda line: main(line.replace("@", f"{tmp_path}/").split(), spark)


def test_run_prints_report_using_custom_rules(sirenlog, tmp_path, capsys):
    (tmp_path / "rules").write_text(
        json.dumps({"type_keywords": {"Abejas": ["PANAL"]}})
    )
    assert (
        sirenlog(
            "run --landing @landing --profiles @profiles --base-dir @ --rules @rules"
        )
        == 0
    )
    report = capsys.readouterr().out
    assert (
        "|1  |2025-01-15|NULL    |Abejas        |PANAL SUR 12 b1, Chile|B-1     |"
        in report
    )


def test_individual_commands_produce_all_exports(spark, sirenlog, tmp_path):
    for line in (
        "ingest --landing @landing --profiles @profiles --base-dir @stages",
        "normalise --base-dir @stages",
        "curate --base-dir @stages",
        "report --base-dir @stages --rows 5",
        "facts --base-dir @stages --target @facts",
        "archive --base-dir @stages --target @archive",
        "refresh-days --base-dir @stages --target @days",
        "extract --base-dir @stages --target @extract",
        "curate-files --files @extract --target @files",
        "export-sheet --base-dir @stages --sheet @sheet",
        "export-sheet --base-dir @stages --sheet @sheet --new-only",
        "import-sheet --sheet @sheet --target @typed",
        "publish --base-dir @stages --store @runs --run 20250115T160000Z",
        "export-run --store @runs --target @warehouse --option compression gzip",
        "merge-runs --store @runs --target @merged",
        "stream ingest --source @landing --profiles @profiles --progress @first --target @live",
        "stream warehouse --source @runs --progress @second --target @live",
    ):
        assert sirenlog(line) == 0, line

    def read_column(table, column):
        return collect_sorted_column(
            spark.read.parquet(*map(str, get_file_mtimes(tmp_path / table))), column
        )

    for table in ("facts", "archive", "live/raw"):
        assert read_column(table, "tweet_id") == ["1"], table
    for table in (
        "days",
        "files/curated",
        "typed",
        "warehouse",
        "merged",
        "live/warehouse",
    ):
        assert read_column(table, "unidades") == ["B-1"], table
    assert read_column("live/warehouse", "run_ts") == ["20250115T160000Z"]


def test_stage_outputs_feed_screening_models_and_queries(
    spark, sirenlog, odd_dir, tmp_path
):
    save(tmp_path / "reviews", REVIEW_SCHEMA, [])
    (tmp_path / PATHS_FILE).write_text(
        json.dumps({"raw_posts": f"{tmp_path}/stages/raw"})
    )
    for line in (
        "run --landing @landing --profiles @profiles --base-dir @stages",
        "screen --base-dir @stages --target @screened",
        "learn-types --base-dir @stages --reviews @reviews --model @model",
        "label --base-dir @stages --model @model --target @labelled",
        "publish --base-dir @stages --store @runs",
        f"reclassify --store @runs --keywords {odd_dir}/class_rules.parquet --target @retyped",
        "query incident_episodes --data @ --out @episodes",
    ):
        assert sirenlog(line) == 0, line
    for table, column, expected in (
        ("screened", "side", "usable"),
        ("labelled", "tipo_incidente", "Incidente"),
        ("retyped", "old_tipo", "Incidente"),
        ("episodes", "place", "PANAL SUR 12"),
    ):
        assert collect_sorted_column(
            spark.read.parquet(f"{tmp_path}/{table}"), column
        ) == [expected]


FAILURE_CASES = {
    "run --landing @absent --profiles @profiles --base-dir @": "the ingest step failed: nothing",
    "ingest --landing @landing --profiles @absent --base-dir @": "there are no account profiles",
    "stream units --source @absent --progress @progress --target @live": "nothing has landed",
    "stream ingest --source @landing --progress @progress --target @live": "parameters: profiles",
    "query clean_text --data @absent": "there is no table raw_posts",
}


@pytest.mark.parametrize("line", FAILURE_CASES)
def test_failure_prints_error_and_exits_nonzero(sirenlog, capsys, line):
    assert sirenlog(line) == 1
    assert FAILURE_CASES[line] in capsys.readouterr().err


def test_query_guide_matches_query_docstrings():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    descriptions = dict(
        re.findall(r"^\| `(\w+)` \| .* \| (.*) \|$", guide, re.MULTILINE)
    )
    assert descriptions.items() >= {
        (name, query.__doc__) for name, query in QUERIES.items()
    }
