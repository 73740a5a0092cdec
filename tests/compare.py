"""Helpers for comparing the schema and rows of a Spark DataFrame with a DuckDB query result."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(root, scale)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _normalise_column(values: pa.ChunkedArray) -> tuple[str, list]:
    if pa.types.is_timestamp(values.type):
        return "timestamp", values.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(values.type):
        return "double", [
            None if x is None else f"{x:.12g}" for x in values.to_pylist()
        ]
    return str(values.type), values.to_pylist()


def _schema_and_rows(table: pa.Table) -> tuple[list, Counter]:
    dtypes, columns = zip(*map(_normalise_column, table.columns))
    return list(zip(table.column_names, dtypes)), Counter(zip(*columns))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as the result of `query`, ignoring row order."""
    actual_schema, actual_rows = _schema_and_rows(df.toArrow())
    with connect(data_dir) as connection:
        expected_schema, expected_rows = _schema_and_rows(
            connection.sql(query).to_arrow_table()
        )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} should be {expected_schema}"
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{len(extra)} rows too many, such as {str(extra[:3])[:900]}; "
        f"{len(missing)} rows lacking, such as {str(missing[:3])[:900]}"
    )


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a small DataFrame as a multiset of row tuples."""
    return Counter(map(tuple, df.collect()))


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run `query` in DuckDB against the tables in `data_dir` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect one column of a small DataFrame in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]
