"""Tests for the query plan properties required to run at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import asc, col, md5, spark_partition_id, when

from sirenlog.analytics import queries as analytics
from sirenlog.errors import InvalidParameter
from sirenlog.folders import scratch_path
from sirenlog.loads.runs import get_latest_run
from sirenlog.operators.columns import create_empty_df
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.numbering import number_in_order
from sirenlog.operators.parallelism import repartition_small_scan
from sirenlog.plans import queries as plans
from sirenlog.plans.features import classify_with_rule_table
from sirenlog.quality import queries as quality
from sirenlog.session import checkpoint_root
from sirenlog.sources.tables import read_table


def get_physical_plan(df):
    """Return the physical plan, or the final adaptive plan if `df` has already been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture
def posts(spark, odd_dir):
    return read_table(spark, odd_dir, "raw_posts")


@pytest.fixture
def cramped(spark):
    """Return a session with broadcast joins disabled and size thresholds that a few thousand rows exceed."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


@pytest.fixture
def hot_rows(cramped):
    """Return a skewed DataFrame with a text column, where a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    text = md5(col("id").cast("string"))
    return cramped.range(0, 30_000, numPartitions=12).withColumns(
        {"key": key, "text": text}
    )


def test_latest_run_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(run_ts,9)" in get_physical_plan(
        get_latest_run(read_table(spark, odd_dir, "curated_runs"))
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.unit_descriptions,
        plans.classify_by_rule_table,
        plans.incident_types_accent_folded,
        quality.extraction_coverage,
        quality.rule_conflicts,
        quality.rule_accuracy,
        quality.rule_table_audit,
        quality.stage_reconciliation,
        quality.unclassified_terms,
        analytics.hour_weekday_profile,
        analytics.incident_episodes,
        analytics.unit_workload,
    ],
)
def test_plan_cleans_text_once_without_python_udfs_single_partition_or_cross_joins(
    spark, odd_dir, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("https?") == 1
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_small_rule_table_is_applied_in_one_scan_without_shuffle(spark, odd_dir, posts):
    plan = get_physical_plan(
        classify_with_rule_table(posts, read_table(spark, odd_dir, "class_rules"))
    )
    assert "Exchange" not in plan and plan.count("Scan") == 1
    [match_node] = [node for node in plan.splitlines() if "lambdafunction" in node]
    assert match_node.count("lambdafunction") == 1 and "upper(" not in match_node


def test_closings_plan_reuses_materialised_facts_and_stays_distributed(spark, odd_dir):
    plan = get_physical_plan(analytics.closing_outcomes_by_type(spark, odd_dir))
    assert not re.search(r"https\?|Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_join_with_empty_table_is_optimised_away(spark, posts):
    assert "Join" not in get_physical_plan(
        lookup_join(posts, create_empty_df(spark, posts.schema), ["tweet_id"], "anti")
    )


def test_lookup_join_uses_skew_join_for_hot_key(hot_rows):
    joined_df = lookup_join(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_row_numbering_splits_hot_key_across_partitions(hot_rows):
    numbered_df = number_in_order(hot_rows, "n", [asc("key")]).rows
    partition_sizes = numbered_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 30_000 / 6


def test_repartitions_only_input_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    parallel_df = spark.range(0, 100, numPartitions=cores)
    assert repartition_small_scan(parallel_df) is parallel_df
    assert repartition_small_scan(
        spark.range(0, 100, numPartitions=1)
    ).rdd.getNumPartitions() == min(cores, 8)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(InvalidParameter, match="spark.checkpoint.dir"):
        checkpoint_root(cluster_session)
