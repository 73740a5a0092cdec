"""Spreadsheet I/O: read legacy stage files and write CSV extracts for end users."""

import csv
import zlib
from collections.abc import Iterator, Sequence
from io import StringIO
from math import ceil
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from sirenlog.errors import raise_if_missing
from sirenlog.folders import distribute_library
from sirenlog.schemas import STAGE_FILE_SCHEMA, TEXT, record
from sirenlog.sources.sheet import CSV_DIALECT
from sirenlog.sources.stages import Stage
from sirenlog.sources.workbooks import read_workbook_rows

# The spreadsheet row limit, excluding the header row.
MAX_ROWS = 1_048_575

_PARSED_FILE_SCHEMA = record(STAGE_FILE_SCHEMA, fault=TEXT)
_PARSE_ERRORS = (BadZipFile, LookupError, ParseError, ValueError, csv.Error, zlib.error)


def _parse_file(file_name: str, content: bytes) -> tuple[list, list, str | None]:
    """Parse a file into its header, data rows and error message, which is None on success."""
    try:
        if file_name.endswith(".xlsx"):
            reader = read_workbook_rows(content)
        else:
            csv.field_size_limit(len(content))
            reader = csv.reader(
                StringIO(content.decode("utf-8-sig"), newline=""), strict=True
            )
        header, *rows = [[cell or None for cell in row] for row in reader if row] or [
            []
        ]
    except _PARSE_ERRORS as error:
        return [], [], f"unreadable: {error}"
    for row_number, row in enumerate(rows, 1):
        if any(row[len(header) :]):
            return header, [], f"line {row_number} has more cells than the header"
    return header, rows, None


def _parse_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, file_name, content in zip(*batch.to_pydict().values()):
            row = file_id, file_name, *_parse_file(file_name, content)
            yield pa.record_batch(
                [[value] for value in row], schema=to_arrow_schema(_PARSED_FILE_SCHEMA)
            )


def read_stage_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file or Excel workbook under `path` as one row, with string header and cells.

    Layouts may differ between files. Neither format is splittable here, so one task reads each file
    in full; files are expected to be small enough to open in a spreadsheet. A corrupt file, or one
    with rows wider than its header, has no cells, and its `fault` column gives the reason.
    """
    distribute_library(spark)
    reader = spark.read.options(pathGlobFilter="*.{csv,xlsx}", recursiveFileLookup=True)
    with raise_if_missing(f"there are no stage files at {path}"):
        files_df = reader.load(path, "binaryFile")
    return files_df.select(xxhash64("path"), "path", "content").mapInArrow(
        _parse_file_batches, _PARSED_FILE_SCHEMA
    )


def write_spreadsheets(
    df: DataFrame, row_count: int, sort_cols: Sequence[Column], path: str
) -> None:
    """Overwrite the directory `path` with `df`, sorted by `sort_cols`, as CSV files with a header.

    `row_count` is the number of rows in `df`. The output is split so that each file stays within
    the spreadsheet row limit.
    """
    partitioned_df = df.repartitionByRange(
        max(ceil(row_count / MAX_ROWS), 1), *sort_cols
    )
    writer = partitioned_df.sortWithinPartitions(*sort_cols).write.mode("overwrite")
    with Stage(df.sparkSession, path).replacing():
        writer.options(**CSV_DIALECT, header=True, maxRecordsPerFile=MAX_ROWS).csv(path)
