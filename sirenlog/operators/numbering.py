"""Assign consecutive row numbers without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from sirenlog.operators.lineage import checkpoint

# monotonically_increasing_id() stores the row position in these low bits, the partition id above.
_POSITION_BITS = 33

# The largest N for which a single task may merge the top N rows of every partition.
MAX_SMALL_TOP_N = 1000


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    size: int


def number_by_position(df: DataFrame, output_col: str, start: int = 1) -> NumberedRows:
    """Prepend `output_col`, numbering rows from `start` in their current physical order.

    Each partition numbers its own rows, offset by the sizes of the preceding partitions; only those
    sizes are collected. Positions are checkpointed first, so task retries can't renumber a row.
    """
    with_ids = checkpoint(df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    ordered_sizes = [
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    ]
    offsets = from_json(
        lit(json.dumps([*accumulate(ordered_sizes, initial=start)])), "array<bigint>"
    )
    row_number = get(offsets, partition_id) + col("_id") % (1 << _POSITION_BITS)
    return NumberedRows(
        with_ids.select(row_number.alias(output_col), *df.columns),
        sum(partition_sizes.values()),
    )


def number_in_order(
    df: DataFrame, output_col: str, order: Sequence[Column]
) -> NumberedRows:
    """Prepend `output_col`, numbering all rows from 1 sorted by `order`.

    The source partition id breaks ties. This lets range partitioning split a large group of equal
    rows and, unlike a random salt, is stable across task retries.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, col("_origin"))
        .sortWithinPartitions(*order)
    )
    return number_by_position(sorted_df.drop("_origin"), output_col)


def top_n(df: DataFrame, output_col: str, order: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows by `order`, numbered from 1 in `output_col`.

    A small `n` needs no full sort. A large `n` uses range partitioning, so no single task holds the
    whole result.
    """
    if n > MAX_SMALL_TOP_N:
        top_rows = number_in_order(df, output_col, order).rows.filter(
            col(output_col) <= n
        )
        return top_rows.withColumn(output_col, col(output_col).cast("int")).orderBy(
            output_col
        )
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(output_col), "*")
