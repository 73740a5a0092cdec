"""Read the first sheet of an Excel workbook (Office Open XML) as rows of strings."""

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from io import BytesIO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# IDs of the built-in date and time number formats.
_DATE_FORMATS = {*range(14, 23), 45, 46, 47}
# Epochs of Excel's default (1900) and 1904 date systems.
_EPOCH = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)


def _read_xml_part(archive: ZipFile, name: str) -> Element:
    return (
        fromstring(archive.read(name))
        if name in archive.namelist()
        else Element("absent")
    )


def _extract_text(element: Element) -> str:
    text_runs = element.findall("{*}t") + element.findall("{*}r/{*}t")
    return "".join(run.text or "" for run in text_runs)


def _find_date_styles(styles: Element) -> set[str]:
    format_ids = _DATE_FORMATS | {
        int(num_fmt.get("numFmtId"))
        for num_fmt in styles.findall("{*}numFmts/*")
        if re.search(
            "[dy]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", num_fmt.get("formatCode").lower()),
        )
    }
    indexed_styles = enumerate(styles.findall("{*}cellXfs/*"))
    return {
        str(index)
        for index, style in indexed_styles
        if int(style.get("numFmtId", 0)) in format_ids
    }


def _find_first_sheet_path(archive: ZipFile, workbook: Element) -> str:
    sheet_attrs = workbook.findall("{*}sheets/*")[0].attrib.values()
    rels = [
        rel
        for rel in _read_xml_part(archive, "xl/_rels/workbook.xml.rels")
        if rel.get("Id") in sheet_attrs
    ]
    return posixpath.join("/xl", rels[0].get("Target")).lstrip("/")


def _column_index(cell_ref: str) -> int:
    """Return the 1-based column index of a cell reference such as AB12."""
    letters = reversed(cell_ref.rstrip("0123456789"))
    return sum(
        (ord(letter) - ord("@")) * 26**power for power, letter in enumerate(letters)
    )


def read_workbook_rows(content: bytes) -> Iterator[list[str]]:
    """Yield the first sheet's rows, with numbers as stored and dates as yyyy-MM-dd HH:mm:ss."""
    archive = ZipFile(BytesIO(content))
    workbook = _read_xml_part(archive, "xl/workbook.xml")
    date_styles = _find_date_styles(_read_xml_part(archive, "xl/styles.xml"))
    shared_strings = list(
        map(_extract_text, _read_xml_part(archive, "xl/sharedStrings.xml"))
    )
    properties = workbook.findall("{*}workbookPr")
    epoch = (
        _EPOCH_1904
        if properties and properties[0].get("date1904") in ("1", "true")
        else _EPOCH
    )

    def parse_cell(cell: Element) -> str:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall("{*}is")))
        if raw_value and cell_type == "n" and cell.get("s") in date_styles:
            return str(epoch + timedelta(seconds=round(float(raw_value) * 86400)))
        return (
            shared_strings[int(raw_value)]
            if raw_value and cell_type == "s"
            else raw_value
        )

    for _, element in iterparse(
        archive.open(_find_first_sheet_path(archive, workbook))
    ):
        if element.tag.endswith("}row"):
            row: list[str] = []
            for cell in element.findall("{*}c"):
                row += [""] * (_column_index(cell.get("r", "")) - len(row) - 1) + [
                    parse_cell(cell)
                ]
            yield row
            element.clear()
