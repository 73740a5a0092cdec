"""Share-of-total calculations for pre-aggregated rows."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def share_within(count_col: str, *keys: str) -> Column:
    """Return `count_col` as a fraction of its sum over the rows with the same `keys`.

    All rows for a key go to one task, so use this only where group size is bounded, for example by
    a fixed set of categories or calendar dates.
    """
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))
