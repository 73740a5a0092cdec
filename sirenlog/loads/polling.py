"""Compute per-account polling intervals, given that a fetch returns only the latest page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    explode,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from sirenlog.operators.numbering import number_in_order

PAGE_SIZES = (10, 50, 100)


def compute_safe_intervals(
    facts: DataFrame, page_sizes: Sequence[int] = PAGE_SIZES
) -> DataFrame:
    """Return the longest polling interval that would miss no posts, per account and page size.

    This is the shortest time any post stayed on the latest page, and `busiest_at` is when that post
    was published. Both are null if the account's posts all fit on one page. Posts are numbered
    chronologically, so a self-join on `n + page_size` finds the post that displaces each one.
    """
    post_times = facts.select("account", unix_seconds("posted_at").alias("second"))
    posts = number_in_order(post_times, "n", [asc("account"), asc("second")]).rows
    time_on_page = col("pushed_off") - col("second")
    min_interval = F.min(
        when(time_on_page.isNotNull(), struct(time_on_page.alias("stay"), "second"))
    )
    return (
        posts.withColumn("page_size", explode(lit(list(page_sizes))))
        .withColumn("n", col("n") + col("page_size"))
        .join(posts.withColumnRenamed("second", "pushed_off"), ["account", "n"], "left")
        .groupBy("account", "page_size")
        .agg(
            count("*").alias("n_posts"),
            min_interval["stay"].alias("safe_interval_s"),
            timestamp_seconds(min_interval["second"]).alias("busiest_at"),
        )
    )
