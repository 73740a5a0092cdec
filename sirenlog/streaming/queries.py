"""Queries that backfill the streaming jobs from a data directory into a scratch directory.

Each query processes its entire input table in several batches, restarting the job between them, and
returns the final contents of the job's main output table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from sirenlog.folders import scratch_path
from sirenlog.operators.parallelism import repartition_small_scan
from sirenlog.sources.tables import resolve_table_path, read_table
from sirenlog.streaming.backfill import backfill
from sirenlog.streaming.board import UnitBoard
from sirenlog.streaming.counts import BurstAlerts, HourlyCounts
from sirenlog.streaming.episodes import LiveEpisodes
from sirenlog.streaming.exports import SheetFeed, WarehouseFeed
from sirenlog.streaming.feed import FileStreamSource
from sirenlog.streaming.job import StreamJob
from sirenlog.streaming.pages import IngestPages, NewIncidents


def _run_backfill(
    job: StreamJob, data_dir: str, table: str, arrival_order: Column
) -> DataFrame:
    source = FileStreamSource(
        source=f"{job.target}/landing", progress=f"{job.target}/progress"
    )
    backfill(
        job,
        source,
        repartition_small_scan(read_table(job.spark, data_dir, table)),
        arrival_order,
    )
    return job.result()


def _backfill_from_pages(job: StreamJob, data_dir: str) -> DataFrame:
    return _run_backfill(job, data_dir, "api_pages", col("page_id"))


def _backfill_from_posts(job: StreamJob, data_dir: str) -> DataFrame:
    ingest_seconds = unix_seconds(col("ingest_ts").try_cast("timestamp"))
    return _run_backfill(job, data_dir, "raw_posts", ingest_seconds)


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API pages incrementally into the raw layer, with each post's page ID and position."""
    profiles_path = resolve_table_path(spark, data_dir, "account_profiles")
    return _backfill_from_pages(
        IngestPages(spark, scratch_path(spark, "stream"), profiles_path), data_dir
    )


def stream_incremental_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an incident table from the first ingested version of each post."""
    profiles_path = resolve_table_path(spark, data_dir, "account_profiles")
    return _backfill_from_pages(
        NewIncidents(spark, scratch_path(spark, "stream"), profiles_path), data_dir
    )


def stream_sheet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an export sheet of deduplicated incidents from the raw posts."""
    return _backfill_from_posts(
        SheetFeed(spark, scratch_path(spark, "stream")), data_dir
    )


def stream_warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge out-of-order runs into a warehouse table, keeping the latest run for each incident."""
    job = WarehouseFeed(spark, scratch_path(spark, "stream"))
    return _run_backfill(job, data_dir, "curated_runs", F.hash("run_ts"))


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts per hour and incident type, including late-arriving posts."""
    return _backfill_from_posts(
        HourlyCounts(spark, scratch_path(spark, "stream")), data_dir
    )


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert per account and one-hour sliding window with at least five classified posts."""
    return _backfill_from_posts(
        BurstAlerts(spark, scratch_path(spark, "stream")), data_dir
    )


def stream_incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize posts into episodes per account and place. Late posts can extend or merge episodes."""
    return _backfill_from_posts(
        LiveEpisodes(spark, scratch_path(spark, "stream")), data_dir
    )


def stream_unit_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest call for each unit."""
    return _backfill_from_posts(
        UnitBoard(spark, scratch_path(spark, "stream")), data_dir
    )
