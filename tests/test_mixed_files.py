"""Tests for reading and curating legacy stage files with mixed schemas."""

from datetime import date
from pathlib import Path
from zipfile import ZipFile

import pytest

from sirenlog.plans.mixed_files import (
    curate_files,
    load_complete_files,
    write_curated_files,
)
from sirenlog.schemas import CURATED_SCHEMA
from sirenlog.sources.spreadsheets import read_stage_files
from sirenlog.sources.warehouse import Warehouse
from tests.compare import collect_sorted_column

FILES = {
    "by_id.csv": 'id,fecha,text\n007,2023-01-01,"uno,\ndos"\n007,2023-01-02,otra\n7,,nan\n',
    "whole.csv": "texto,unidades,ubicacion,tipo_incidente,username,fecha\nt,B-1,l,i,u,2023-01-01\n",
    "undated.csv": "username,texto\nnorte\n",
    "stray.csv": "Username\n",
    "empty.csv": "\n",
}


@pytest.fixture
def files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name, content in FILES.items():
        (tmp_path / "old" / name).write_text(content)
    return read_stage_files(spark, f"{tmp_path}/old")


def test_each_file_is_deduplicated_by_its_own_key_or_rejected_with_reason(
    spark, files, tmp_path
):
    result = write_curated_files(files, f"{tmp_path}/curated", f"{tmp_path}/decisions")
    assert collect_sorted_column(result.rows, "texto") == ["nan", "t", "uno,\ndos"]
    assert result.counts == {"files": 5, "rejected": 3}

    decisions = spark.read.parquet(f"{tmp_path}/decisions").collect()
    assert {
        Path(row.file_name).stem: (row.key_columns, row.rejection) for row in decisions
    } == {
        "by_id": (["id"], None),
        "whole": (["fecha", "username", "ubicacion"], None),
        "undated": (["username"], "no fecha"),
        "stray": ([], "no key column"),
        "empty": ([], "no key column"),
    }


def test_warehouse_loads_only_complete_files_and_maps_columns_by_name(
    spark, files, tmp_path
):
    warehouse = Warehouse(f"{tmp_path}/warehouse")
    assert collect_sorted_column(load_complete_files(files, warehouse), "n_loaded") == [
        0,
        0,
        0,
        0,
        1,
    ]
    loaded_rows = warehouse.read(spark).select(CURATED_SCHEMA.names).collect()
    assert loaded_rows == [(date(2023, 1, 1), "u", "i", "l", "B-1", "t")]


def test_malformed_files_are_rejected_and_valid_files_are_curated(spark, tmp_path):
    # The corruption in these files is synthetic.
    malformed_files = {
        "ragged.csv": "fecha\n2023-01-01\n2023-01-02,spare\n",
        "cut.xlsx": "PK",
    }
    (tmp_path / "old").mkdir()
    for name, content in {**malformed_files, "whole.csv": FILES["whole.csv"]}.items():
        (tmp_path / "old" / name).write_text(content)
    stage_files = read_stage_files(spark, f"{tmp_path}/old")
    result = write_curated_files(
        stage_files, f"{tmp_path}/curated", f"{tmp_path}/decisions"
    )
    assert collect_sorted_column(result.rows, "texto") == ["t"]
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/decisions"), "rejection"
    ) == [
        None,
        "line 2 has more cells than the header",
        "unreadable: File is not a zip file",
    ]


WORKBOOK_PARTS = {
    "workbook.xml": '<sheets><sheet xmlns:r="links" name="Hoja" r:id="rId7"/></sheets>',
    "_rels/workbook.xml.rels": '<Relationship Id="rId7" Target="worksheets/one.xml"/>',
    "sharedStrings.xml": "<si><t>fecha</t></si><si><r><t>te</t></r><r><t>xt</t></r></si>",
    "styles.xml": """<numFmts><numFmt numFmtId="164" formatCode="YYYY-MM-DD"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs>""",
    "worksheets/one.xml": """<sheetData>
        <row><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>ubicacion</t></is></c>
            <c r="C1" t="s"><v>1</v></c></row>
        <row><c r="A2" s="1"><v>44927</v></c><c r="C2" s="0"><v>12</v></c></row></sheetData>""",
}


def test_xlsx_workbook_is_read_like_csv(spark, tmp_path):
    with ZipFile(tmp_path / "stage.xlsx", "w") as workbook:
        for name, content in WORKBOOK_PARTS.items():
            workbook.writestr(f"xl/{name}", f'<part xmlns="sheets">{content}</part>')
    [row] = curate_files(read_stage_files(spark, str(tmp_path))).collect()
    assert (row.fecha, row.ubicacion, row.texto) == (date(2023, 1, 1), None, "12")
