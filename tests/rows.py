"""Helpers for building small test tables. All accounts, posts and addresses are synthetic."""

import json
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirenlog.sources.tables import TABLES, default_table_path

NOON = datetime(2025, 1, 15, 15, tzinfo=timezone.utc)


def format_api_timestamp(seconds: float = 0, start: datetime = NOON) -> str:
    """Format `start` plus `seconds` as an API timestamp (default: a summer noon in Santiago)."""
    return (start + timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def make_post(
    tweet_id: str | None, text: str | None = "CASA SUR 12 B-1", at: int = 0, **cells
) -> dict:
    """Build a raw post row, created `at` seconds after noon and ingested a minute later."""
    return {
        "tweet_id": tweet_id,
        "author_id": "7",
        "username": "norte",
        "name": "Central Norte",
        "verified": True,
        "created_at": format_api_timestamp(at),
        "text": text,
        "lang": "es",
        "ingest_ts": format_api_timestamp(at + 60),
        "source_username": "norte",
        **cells,
    }


def make_response_body(*posts: dict, users: list[dict] | None = None) -> str:
    """Build the JSON body of an API response containing the given raw posts."""
    fields = ("author_id", "created_at", "text", "lang")
    data = [
        {"id": row["tweet_id"], **{name: row[name] for name in fields}} for row in posts
    ]
    return json.dumps({"data": data, "includes": {"users": users}})


def make_page(page_id: int, text: str | None, **cells) -> dict:
    """Build a landed API response row with `text` as its body."""
    return {
        "page_id": page_id,
        "source_username": "norte",
        "fetched_at": NOON + timedelta(hours=page_id),
        "max_results": 10,
        "http_status": 200,
        "body": text,
        **cells,
    }


def make_incident(texto: str | None = "CASA SUR 12 B-1", **cells) -> dict:
    """Build a curated incident row that also conforms to the normalised schema."""
    return {
        "fecha": NOON.date(),
        "username": "norte",
        "tipo_incidente": "Incendio",
        "ubicacion": "SUR 12, Chile",
        "unidades": "B-1",
        "texto": texto,
        "text_clean": texto,
        **cells,
    }


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the given schema; missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def save(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    """Write `rows` to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_data_dir(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table to `data_dir`; tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        save(
            Path(default_table_path(str(data_dir), name)), schema, tables.get(name, [])
        )
    return str(data_dir)


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column function to `texts` and return a mapping from each text to its result."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", function(col("text"))).collect())


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of each data file under `directory`."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}
