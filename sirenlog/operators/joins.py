"""Skew-tolerant joins for inputs whose large side may have a hot key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to the lookup `table` on `keys`, using null-safe equality.

    There is no broadcast hint: Spark broadcasts `table` if it is small enough, and otherwise splits
    skewed partitions of `rows` across tasks. AQE skew handling requires both sides to come directly
    from a shuffle, which is not the case for a table just aggregated by `keys`. Packing the join
    keys into a struct forces that shuffle.
    """
    join_key = struct(*keys)
    lookup = table.withColumn("_key", join_key).drop(*keys)
    return rows.withColumn("_key", join_key).join(lookup, "_key", how).drop("_key")
