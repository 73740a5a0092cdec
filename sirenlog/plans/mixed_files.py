"""Process stage files with different schemas in a single job.

Each input row is a file: its `file_id`, its `header` and its lines in `cells`. Schema-dependent
decisions (available columns, deduplication key) are evaluated per file as column expressions, so
the query plan is independent of the number of files and schemas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from sirenlog import schemas
from sirenlog.functions.times import to_local_date, parse_date, parse_timestamp
from sirenlog.operators.columns import get_existing_columns
from sirenlog.operators.dedupe import keep_least
from sirenlog.plans.curate import CONTENT_COLUMNS, ID_COLUMNS, TEXT_COLUMNS
from sirenlog.rules import MISSING_TYPE, DEFAULT_ZONE
from sirenlog.sources.stages import Stage, WriteResult, ObservedCounts
from sirenlog.sources.warehouse import Warehouse


def _literal_array(names: Sequence[str]) -> Column:
    return array(*map(lit, names))


def _intersect_header(names: Sequence[str]) -> Column:
    return array_intersect(_literal_array(names), "header")


def _has_any_column(*names: str) -> Column:
    return size(_intersect_header(names)) > 0


def _get_header_index(name: Column | str) -> Column:
    """Return the first zero-based index of `name` in the header, or -1 (out of bounds) if absent."""
    return (array_position("header", name) - 1).cast("int")


def _explode_lines(
    files: DataFrame, indexes: dict[str, Column], **file_columns: Column
) -> DataFrame:
    """Return one row per `line`, with its `line_no`, the cells at `indexes`, and `file_columns`."""
    indexed_files = files.withColumns({**indexes, **file_columns})
    lines = indexed_files.select("*", posexplode("cells").alias("line_no", "line"))
    cells = {name: get("line", col(name)) for name in indexes}
    return lines.drop("cells", "header").withColumns(
        {"line_no": col("line_no") + 1, **cells}
    )


def _get_header_indexes(names: Sequence[str]) -> dict[str, Column]:
    return {name: _get_header_index(name) for name in names}


def _with_parsed_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fecha", parse_date(col("fecha")))


def conform_files(files: DataFrame) -> DataFrame:
    """Conform every line to the report schema, filling missing columns with nulls."""
    lines = _explode_lines(files, _get_header_indexes(schemas.REPORT_SCHEMA.names))
    return _with_parsed_date(lines).select(
        "file_id", "line_no", *schemas.REPORT_SCHEMA.names
    )


def resolve_line_dates(files: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return each line's local date: `fecha` if the file has it, else `derived` from `created_at`."""
    names = ("fecha", "created_at")
    lines = _explode_lines(
        files.filter(_has_any_column(*names)),
        _get_header_indexes(names),
        derived=~_has_any_column("fecha"),
    )
    derived_date = to_local_date(parse_timestamp(col("created_at")), zone)
    local_date = when(col("derived"), derived_date).otherwise(parse_date(col("fecha")))
    return lines.select("file_id", "line_no", local_date.alias("fecha"), "derived")


def with_duplicate_key(files: DataFrame) -> DataFrame:
    """Add each file's deduplication `key_columns`, and a `rejection` reason if it can't be curated."""
    key = when(_has_any_column(*ID_COLUMNS), _intersect_header(ID_COLUMNS)).otherwise(
        _intersect_header(CONTENT_COLUMNS)
    )
    rejection = when(size("key_columns") == 0, "no key column").when(
        ~_has_any_column("fecha"), "no fecha"
    )
    rejection = coalesce(*get_existing_columns(files, ["fault"]), rejection)
    return files.withColumn("key_columns", key).withColumn("rejection", rejection)


def curate_files(files: DataFrame) -> DataFrame:
    """Deduplicate each file on its own key, returning the curated columns of the first occurrence."""
    lines = _explode_lines(
        with_duplicate_key(files).filter(col("rejection").isNull()),
        {
            **_get_header_indexes(schemas.REPORT_SCHEMA.names),
            "texto": _get_header_index(get(_intersect_header(TEXT_COLUMNS), 0)),
        },
        key_indexes=transform("key_columns", _get_header_index),
        typed=_has_any_column("tipo_incidente"),
    )
    max_key_length = max(len(ID_COLUMNS), len(CONTENT_COLUMNS))
    key_values = [
        get("line", get("key_indexes", i)).alias(f"cell_{i}")
        for i in range(max_key_length)
    ]
    incident_type = when(col("typed"), col("tipo_incidente")).otherwise(MISSING_TYPE)
    keyed_lines = _with_parsed_date(
        lines.withColumn("tipo_incidente", incident_type)
    ).select(
        "file_id",
        "line_no",
        *schemas.CURATED_SCHEMA.names,
        struct(*key_values).alias("key"),
    )
    return keep_least(keyed_lines, ["file_id", "key"], by=["line_no"]).drop("key")


def write_curated_files(
    files: DataFrame, curated_path: str, decisions_path: str
) -> WriteResult:
    """Write one curated table for all files, and each file's key or rejection to `decisions_path`."""
    spark = files.sparkSession
    metrics = ObservedCounts("stage files", rejected=col("rejection").isNotNull())
    decisions = with_duplicate_key(files).select(
        "file_id", "file_name", "key_columns", "rejection"
    )
    Stage(spark, decisions_path).write(metrics.watch(decisions))
    counts = metrics.report()
    written = Stage(spark, curated_path).write(curate_files(files))
    return WriteResult(
        written, {"files": counts["rows"], "rejected": counts["rejected"]}
    )


def load_complete_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the files that have all six curated columns, and return every file's load status.

    Loaded rows keep their `file_id`, so `n_loaded` is counted from the warehouse table itself.
    """
    required_columns = schemas.CURATED_SCHEMA.names
    missing_columns = array_join(
        array_except(_literal_array(required_columns), "header"), ", "
    )
    validated_files = files.withColumn("missing", missing_columns).withColumn(
        "accepted", col("missing") == ""
    )
    lines = _explode_lines(
        validated_files.filter("accepted"), _get_header_indexes(required_columns)
    )
    warehouse.append(_with_parsed_date(lines).select(*required_columns, "file_id"))

    loaded_counts = warehouse.read(files.sparkSession).groupBy("file_id").count()
    n_lines = size("cells").cast("bigint").alias("n_lines")
    return (
        validated_files.select("file_id", "accepted", "missing", n_lines)
        .join(loaded_counts, "file_id", "left")
        .withColumn("n_loaded", zeroifnull("count"))
        .drop("count")
    )
