"""Sessionize events per key, grouping consecutive events that are at most `gap` seconds apart.

Time is bucketed into slots of `gap` seconds. Events in the same slot always share a session, so
they are pre-aggregated, and the window that finds session starts sees at most one row per key and
slot, even for hot keys. Times are epoch seconds in the `second` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, when


def get_time_slot(epoch_seconds: Column, gap: int) -> Column:
    """Return the index of the time slot that contains `epoch_seconds`."""
    return floor(epoch_seconds / gap)


def aggregate_by_slot(
    events: DataFrame, keys: Sequence[str], gap: int, *aggregates: Column
) -> DataFrame:
    """Return one row per key and `slot`, with `first_second`, `last_second` and `aggregates`."""
    return events.groupBy(*keys, get_time_slot(col("second"), gap).alias("slot")).agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        *aggregates
    )


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Add `session_start` to intervals from `first_second` to `last_second`, which may overlap."""
    window = Window.partitionBy(*keys).orderBy("first_second")
    prev_max_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("first_second") - prev_max_end > gap, lit(True))
    with_starts = intervals.withColumn(
        "session_start", when(is_new_session, col("first_second"))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))
