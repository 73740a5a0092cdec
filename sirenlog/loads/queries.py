"""Entry points that run export and maintenance jobs against a data directory.

The data directory is treated as read-only. Jobs whose target already contains data operate on a
copy of it in a scratch directory.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from sirenlog.folders import scratch_path
from sirenlog.loads import runs
from sirenlog.loads.archive import PostArchive
from sirenlog.loads.authors import build_profile_history
from sirenlog.loads.cursors import compute_account_cursors
from sirenlog.loads.daily_table import DailyTable
from sirenlog.loads.history import write_history
from sirenlog.loads.polling import compute_safe_intervals
from sirenlog.operators.parallelism import repartition_small_scan
from sirenlog.plans.facts import build_facts
from sirenlog.plans.mixed_files import write_curated_files
from sirenlog.sources.stages import Stage
from sirenlog.sources.tables import resolve_table_path, read_table
from sirenlog.sources.warehouse import Warehouse


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "curated_runs")


def _read_landing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "api_pages"), read_table(
        spark, data_dir, "account_profiles"
    )


def _get_landing_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return resolve_table_path(spark, data_dir, "api_pages"), resolve_table_path(
        spark, data_dir, "account_profiles"
    )


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that differ between the two latest runs."""
    return runs.diff_latest_runs(_read_runs(spark, data_dir))


def reclassify_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify all runs with the operators' keyword rules and count the type transitions."""
    rule_table = read_table(spark, data_dir, "class_rules")
    return runs.reclassify(
        repartition_small_scan(_read_runs(spark, data_dir)),
        rule_table,
        scratch_path(spark, "runs"),
    )


def touched_days_refresh(
    spark: SparkSession, data_dir: str, batch_from: str = "2025-06-01"
) -> DataFrame:
    """Return the daily table's row counts per day before and after loading the latest batch."""
    posts = repartition_small_scan(read_table(spark, data_dir, "raw_posts"))
    table = DailyTable(spark, scratch_path(spark, "daily"))
    table.rebuild(posts.filter(col("ingest_ts") < batch_from))
    return table.growth(table.refresh(posts.filter(col("ingest_ts") >= batch_from)))


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of an author's username, name and verified flag, and its valid period."""
    history = build_profile_history(read_table(spark, data_dir, "raw_posts"))
    return Stage(spark, scratch_path(spark, "authors")).write(history)


def fetch_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post id to resume fetching from and the recent failure count for each account."""
    cursors = compute_account_cursors(*_read_landing_tables(spark, data_dir))
    return Stage(spark, scratch_path(spark, "cursors")).write(cursors)


def polling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest polling interval that misses no posts, per account and page size."""
    return compute_safe_intervals(build_facts(read_table(spark, data_dir, "raw_posts")))
