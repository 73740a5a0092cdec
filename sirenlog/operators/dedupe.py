"""Deterministic deduplication: the same row is kept on every run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number

from sirenlog.errors import InvalidParameter


def keep_greatest(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key, ordered by `by` and then the other columns from left to right.

    Null keys compare equal, null values sort lowest and strings are ordered by code point.
    """
    return _keep_first(df, keys, by, descending=True)


def keep_least(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Keep the least row per key, using the same ordering as `keep_greatest`."""
    return _keep_first(df, keys, by, descending=False)


def _keep_first(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], descending: bool
) -> DataFrame:
    if not keys:
        raise InvalidParameter("removing duplicates needs at least one key column")
    sort_cols = [*by, *(name for name in df.columns if name not in (*keys, *by))]
    if not sort_cols:
        return df.distinct()
    # Spark also applies "rank = 1" map-side (WindowGroupLimit), so a hot key shuffles only one row
    # per task.
    window = Window.partitionBy(*keys).orderBy(
        *map(desc if descending else asc, sort_cols)
    )
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )
