"""Document schema conventions and helpers shared by the text operators.

A document table has an integer `doc_id` and a `text` column, both nullable. It may contain
duplicate rows and ids, and other columns may have any name. An operator that adds a column
overwrites any existing column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# A document's composite key. `edition` is a text hash that distinguishes texts with the same id.
IDENTITY_COLUMNS = ("doc_id", "edition")


def identity_columns() -> list[Column]:
    """Return the expressions that compute a document's `IDENTITY_COLUMNS`."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("edition"),
    ]


def document_sort_key() -> Column:
    """Return a struct that sorts documents by id (nulls last), then by edition."""
    return struct(col("doc_id").isNull().alias("anonymous"), *IDENTITY_COLUMNS)


def utf8_bytes(column_name: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return coalesce(col(column_name).cast("string"), lit("")).cast("binary")


def wrap_rows(rows: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `extra_columns`."""
    return rows.select(struct("*").alias("row"), *extra_columns)


def unwrap_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `new_columns`, replacing same-named columns in place."""
    columns = [
        new_columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in new_columns.items())
    )
