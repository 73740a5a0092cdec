"""Approximate aggregates that use fixed-size sketches to avoid shuffling every distinct value."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_seconds,
)

from sirenlog.analytics.volumes import truncate_to_month
from sirenlog.functions.times import parse_timestamp
from sirenlog.operators.lineage import filter_without_pushdown

# 2^15 registers: at most 32 KiB per month, with a standard error near 0.6%.
_HLL_LG_CONFIG_K = 15

# Maximum relative rank error of the approximate quantiles.
_RANK_ERROR = 0.001

# A frequent-items sketch overcounts by at most this factor * row count / sketch capacity.
_OVERCOUNT_FACTOR = 3.5

# Partial sketches are first merged in this many groups, so no single task receives all of them.
_MERGE_GROUPS = 256


def build_monthly_sketches(normalised: DataFrame) -> DataFrame:
    """Return each month's count of non-null locations and a HyperLogLog `sketch` of them."""
    sketches = normalised.groupBy(truncate_to_month()).agg(
        count("ubicacion").alias("n_rows"),
        hll_sketch_agg("ubicacion", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    return filter_without_pushdown(
        sketches, col("month").isNotNull() & (col("n_rows") > 0)
    )


def estimate_distinct_locations(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct location counts.

    `sketches` can be any range of months from `build_monthly_sketches`.
    """
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month"))
    return sketches.select(
        "month",
        "n_rows",
        hll_sketch_estimate("sketch").alias("approx_locations"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_to_date"),
    )


def estimate_fetch_delay_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate per-account quantiles of the delay in seconds between posting and first fetch."""
    fetched_second, posted_second = (
        unix_seconds(parse_timestamp(col(c))) for c in ("ingest_ts", "created_at")
    )
    quantiles = percentile_approx("delay", [0.5, 0.9, 0.99], int(1 / _RANK_ERROR))
    return (
        posts.filter(col("tweet_id").isNotNull())
        .groupBy("source_username", "tweet_id")
        .agg(F.min(fetched_second - posted_second).alias("delay"))
        .filter(col("delay").isNotNull())
        .groupBy("source_username")
        .agg(
            count("*").alias("n_posts"),
            quantiles[0].alias("p50_s"),
            quantiles[1].alias("p90_s"),
            quantiles[2].alias("p99_s"),
            F.max("delay").alias("max_s"),
        )
    )


def estimate_frequent_locations(
    normalised: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find frequent locations (heavy hitters) and estimate their row counts.

    The threshold is 1 / `inverse_support` of the rows with a location. The sketch never undercounts
    and is sized to overcount by less than half the threshold, so every location that meets the
    threshold is returned and none below half of it is.
    """
    sketch_capacity = lit(ceil(2 * _OVERCOUNT_FACTOR * inverse_support))
    partial_sketches = (
        filter_without_pushdown(normalised, col("ubicacion").isNotNull())
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            count("*").alias("n_rows"),
            call_function(
                "approx_top_k_accumulate", "ubicacion", sketch_capacity
            ).alias("sketch"),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", sketch_capacity)
    # Group by a constant so empty input yields no rows; a global aggregate would merge zero sketches.
    top_items = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_rows").alias("n_total"),
        call_function(
            "approx_top_k_estimate", merged_sketch, lit(2 * inverse_support)
        ).alias("items"),
    )
    return top_items.select(
        inline("items").alias("ubicacion", "approx_rows"), "n_total"
    ).filter(col("approx_rows") * inverse_support >= col("n_total"))
