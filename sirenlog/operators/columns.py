"""Column validation and schema enforcement."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, when
from pyspark.sql.types import DataType, StructField, StructType

from sirenlog.errors import MissingColumns, UnconvertibleColumns
from sirenlog.functions.times import to_local_date, parse_date, format_utc_timestamp
from sirenlog.schemas import DATE, TIMESTAMP, TEXT

_NON_SCALAR_TYPES = ("array", "map", "struct", "binary")
_DATE_CONVERTIBLE_TYPES = ("string", "timestamp", "timestamp_ntz", "void")

# Used where a plain cast would be too lenient or would depend on the session time zone.
_CONVERSIONS = {
    (TEXT, DATE): parse_date,
    (TIMESTAMP, DATE): lambda timestamp: to_local_date(timestamp, "UTC"),
    (TIMESTAMP, TEXT): format_utc_timestamp,
}


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are columns of `df` (case-sensitive)."""
    return [name for name in names if name in df.columns]


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumns` listing any of `names` that are missing from `df`."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumns(table_name, missing)


def find_type_mismatches(df: DataFrame, schema: StructType) -> dict[str, DataType]:
    """Map each column whose type in `df` differs from `schema` to its actual type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    return {
        f.name: actual_types[f.name]
        for f in schema
        if actual_types.get(f.name, f.dataType) != f.dataType
    }


def conform_to_schema(
    df: DataFrame, schema: StructType, **defaults: object
) -> DataFrame:
    """Select and cast exactly the columns of `schema`; values that can't be cast become null.

    Timestamps convert to dates in UTC, and NaN (which spreadsheet tools write for blank cells)
    becomes null. Raises `UnconvertibleColumns` listing any columns with an incompatible type.
    Missing columns are filled from `defaults`, or with null. Defaults never replace nulls in an
    existing column.
    """
    input_columns = df.columns
    mismatches = find_type_mismatches(df, schema)
    errors = [
        f"{name} is {source_type.simpleString()}, not {schema[name].dataType.simpleString()}"
        for name, source_type in mismatches.items()
        if source_type.typeName() in _NON_SCALAR_TYPES
        or (
            schema[name].dataType == DATE
            and source_type.typeName() not in _DATE_CONVERTIBLE_TYPES
        )
    ]
    if errors:
        raise UnconvertibleColumns(f"columns can't be converted: {'; '.join(errors)}")

    def cast_field(field: StructField) -> Column:
        column = col(field.name)
        source_type = mismatches.get(field.name)
        if field.name not in input_columns:
            return lit(defaults.get(field.name)).cast(field.dataType)
        if convert := _CONVERSIONS.get((source_type, field.dataType)):
            return convert(column)
        if source_type is not None and source_type.typeName() in ("float", "double"):
            column = when(~isnan(column), column)
        return column.try_cast(field.dataType)

    return df.select([cast_field(field).alias(field.name) for field in schema])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer knows is empty, so it can prune joins."""
    return conform_to_schema(spark.range(1).drop("id"), schema).limit(0)
