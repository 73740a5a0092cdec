"""Running aggregates per key, for keys too large for a single window partition."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, least, struct, zeroifnull


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Apply this aggregate to `value` as a regular window function."""
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over preceding rows, giving 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), asc
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum `value` over preceding rows; equivalent to `lag` on the ordering column."""
    return RunningAggregate(value, F.max, greatest, asc)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum `value` over following rows; equivalent to `lead` on the ordering column."""
    return RunningAggregate(value, F.min, least, desc)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of `aggregates`, partitioned by `keys` and sorted by `order`.

    `block` splits each key's rows into blocks, such as days, and must be non-decreasing in `order`.
    Blocks are processed in parallel, and a second window with one row per block computes the
    carry-over between them. `rows` is read twice, so checkpoint it if it is expensive to compute.
    """
    with_blocks = rows.withColumn("_stretch", struct(*keys, block.alias("_block")))
    key_fields = [f"_stretch.{key}" for key in keys]
    carry_over = (
        with_blocks.groupBy("_stretch")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            "_stretch",
            *(
                agg.over(col(name), key_fields, ["_stretch._block"]).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )
    running_cols = {
        name: agg.combine(col(name), agg.over(agg.value, ["_stretch"], order))
        for name, agg in aggregates.items()
    }
    return (
        with_blocks.join(carry_over, "_stretch", "left")
        .withColumns(running_cols)
        .drop("_stretch")
    )
