"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, when

from sirenlog.analytics import estimates, queries, sql
from tests.compare import fetch_sql_rows


def test_delay_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    delays_by_account = dict(fetch_sql_rows(sql.SORTED_DELAYS, data_dir))
    actual = queries.approx_ingest_delay(spark, data_dir).collect()
    assert sorted(row.source_username for row in actual) == sorted(delays_by_account)
    for row in actual:
        delays = delays_by_account[row.source_username]
        assert (row.n_posts, row.max_s) == (len(delays), delays[-1])
        for quantile, delay in {
            0.5: row.p50_s,
            0.9: row.p90_s,
            0.99: row.p99_s,
        }.items():
            assert delay in delays
            assert bisect_right(delays, delay) >= (quantile - 0.01) * len(delays)
            assert bisect_left(delays, delay) <= (quantile + 0.01) * len(delays)


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    approx_counts = {row.ubicacion: row.approx_rows for row in actual}
    assert len(approx_counts) == len(actual) and {row.n_total for row in actual} == {
        total
    }
    assert approx_counts.keys() >= {
        location for location, count in exact_counts.items() if count >= total / 1000
    }
    for location, estimate in approx_counts.items():
        assert (
            exact_counts[location]
            >= total / 2000
            >= abs(estimate - exact_counts[location])
        )


def test_finds_locations_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    location = when(bucket < 330, -1).when(bucket < 380, -bucket).otherwise(col("id"))
    df = spark.range(0, 200_000, numPartitions=5).select(
        location.cast("string").alias("ubicacion")
    )
    exact_counts = dict(df.groupBy("ubicacion").count().collect())
    assert_heavy_hitters(
        estimates.estimate_frequent_locations(df).collect(), exact_counts
    )
