"""Tests for streaming jobs, covering mid-batch crash recovery and late-arriving posts."""

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from sirenlog.errors import StorageConflict
from sirenlog.functions.times import DAY, HOUR
from sirenlog.schemas import (
    CURATED_RUN_SCHEMA,
    PAGE_SCHEMA,
    POST_SCHEMA,
    PROFILE_SCHEMA,
)
from sirenlog.sources.snapshots import SnapshotTable
from sirenlog.streaming.board import UnitBoard
from sirenlog.streaming.counts import BurstAlerts, HourlyCounts
from sirenlog.streaming.episodes import LiveEpisodes
from sirenlog.streaming.exports import SheetFeed, WarehouseFeed
from sirenlog.streaming.feed import FileStreamSource
from sirenlog.streaming.once import drop_local_duplicates
from sirenlog.streaming.pages import IngestPages, NewIncidents
from tests.compare import collect_sorted_column, collect_row_counts
from tests.rows import (
    make_response_body,
    get_file_mtimes,
    make_df,
    make_incident,
    make_page,
    make_post,
    save,
)
from tests.stops import Stopped, crash_before_publish

# Each batch contains duplicates from the previous batch as well as new records.
POSTS = [make_post(str(n), f"CASA SUR 12 B-1 Q-{n}", at=n) for n in (1, 2, 3)]
BATCHES = {
    POST_SCHEMA: [POSTS[:n] for n in (1, 2, 3)],
    PAGE_SCHEMA: [
        [
            make_page(n, make_response_body(*POSTS[:n], make_post(None))),
            make_page(-n, ""),
        ]
        for n in (1, 2, 3)
    ],
    CURATED_RUN_SCHEMA: [
        [make_incident("uno", run_ts=run), make_incident(run, run_ts=run)]
        for run in "bca"
    ],
}

# For each job, an output column and its expected values after all three batches.
EXPECTED_OUTPUTS = {
    IngestPages: ("page_id", [1, 1, 2, 2, 2, 3, 3, 3, 3]),
    NewIncidents: ("tweet_id", ["1", "2", "3"]),
    SheetFeed: ("row_no", [1, 2, 3]),
    WarehouseFeed: ("last_run", ["a", "b", "c", "c"]),
    HourlyCounts: ("n_posts", [3]),
    BurstAlerts: ("n_posts", [3, 3, 3, 3]),
    LiveEpisodes: ("n_posts", [3]),
    UnitBoard: ("tweet_id", ["1", "2", "3", "3"]),
}


def make_job(spark, job_class, target_dir):
    if job_class.reads is PAGE_SCHEMA:
        return job_class(
            spark, str(target_dir), save(target_dir / "profiles", PROFILE_SCHEMA, [])
        )
    return job_class(
        spark, str(target_dir), **({"threshold": 3} if job_class is BurstAlerts else {})
    )


def land_and_run(job, *rows):
    """Append `rows` to the landing directory, run the job from its checkpoint, and return its output."""
    stream_source = FileStreamSource(f"{job.target}/landing", f"{job.target}/progress")
    if rows:
        make_df(job.spark, job.reads, rows).coalesce(1).write.mode("append").parquet(
            stream_source.source
        )
    job.start(stream_source).awaitTermination()
    return job.result()


def crash_before_checkpoint(job_class):
    """Patch the job to crash after writing a batch but before Spark commits it to the checkpoint."""
    original_store = job_class.store

    def store_and_crash(job, batch_df, batch_id):
        original_store(job, batch_df, batch_id)
        raise Stopped

    return patch.object(job_class, "store", store_and_crash)


def assert_recovers(job, crash_patch):
    first_batch, second_batch, third_batch = BATCHES[job.reads]
    land_and_run(job, *first_batch)
    with pytest.raises(StreamingQueryException, match="Stopped"), crash_patch:
        land_and_run(job, *second_batch)
    column_name, expected = EXPECTED_OUTPUTS[type(job)]
    assert (
        collect_sorted_column(land_and_run(job, *third_batch), column_name) == expected
    )


@pytest.mark.parametrize("kind", EXPECTED_OUTPUTS)
def test_replayed_batch_is_applied_exactly_once(spark, tmp_path, kind):
    assert_recovers(make_job(spark, kind, tmp_path), crash_before_checkpoint(kind))
    if kind.reads is PAGE_SCHEMA:
        assert collect_sorted_column(
            spark.read.parquet(f"{tmp_path}/quarantine"), "page_id"
        ) == [-3, -2, -1]


@pytest.mark.parametrize(
    ("kind", "done"), [(BurstAlerts, 0), (LiveEpisodes, 1), (NewIncidents, 0)]
)
def test_recovers_from_partially_written_batch(spark, tmp_path, kind, done):
    assert_recovers(make_job(spark, kind, tmp_path), crash_before_publish(after=done))


def test_rejects_mismatched_target_and_checkpoint(spark, tmp_path):
    job = make_job(spark, IngestPages, tmp_path)
    land_and_run(job, make_page(1, make_response_body(make_post("1"))))
    landing_dir = f"{tmp_path}/landing"
    with pytest.raises(StorageConflict):
        job.start(FileStreamSource(landing_dir, f"{tmp_path}/new progress"))
    with pytest.raises(StorageConflict):
        replace(job, target=f"{tmp_path}/new target").start(
            FileStreamSource(landing_dir, f"{tmp_path}/progress")
        )


def test_processes_backlog_in_size_limited_batches(spark, tmp_path):
    job = make_job(spark, IngestPages, tmp_path)
    for page_id in range(3):
        save(
            tmp_path / f"landing/{page_id}.parquet",
            PAGE_SCHEMA,
            [make_page(page_id, make_response_body(make_post("1")))],
        )
    stream_source = FileStreamSource(
        f"{tmp_path}/landing", f"{tmp_path}/progress", interval="1 second", max_bytes=1
    )
    query = job.start(stream_source)
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_column(spark.read.parquet(f"{tmp_path}/raw"), "batch") == [
        0,
        1,
        2,
    ]


def test_deduplicates_within_each_partition(spark):
    df = spark.range(0, 9000, numPartitions=2).selectExpr(
        "nullif(id % 2, 0) a", "'x' b"
    )
    assert collect_row_counts(drop_local_duplicates(df)) == {
        (None, "x"): 2,
        (1, "x"): 2,
    }


def test_deduplicates_hot_key_across_batches_within_partition(spark):
    df = spark.range(0, 90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) as key"
    )
    unique_key_counts = {(key,): 1 for key in range(90_000) if key % 3}
    assert collect_row_counts(drop_local_duplicates(df)) == {
        (-1,): 2,
        **unique_key_counts,
    }


def test_keeps_first_valid_post_version_and_restart_is_noop(spark, tmp_path):
    job = make_job(spark, NewIncidents, tmp_path)
    invalid_post = make_post("1", "sin hora", created_at="ayer")
    land_and_run(
        job,
        make_page(2, make_response_body(make_post("1", "tercero"))),
        make_page(1, make_response_body(invalid_post, make_post("1", "uno"))),
    )
    land_and_run(
        job,
        make_page(
            3,
            make_response_body(
                make_post("1", "editado"), make_post("2", "viejo", at=-900 * DAY)
            ),
        ),
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_sorted_column(land_and_run(job), "texto") == ["uno", "viejo"]
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/rejected"), "text"
    ) == ["sin hora"]


def test_burst_alert_triggers_on_fifth_post(spark, tmp_path):
    job = BurstAlerts(spark, str(tmp_path))
    initial_posts = [make_post(str(n)) for n in range(4)]
    assert land_and_run(
        job, *initial_posts, *initial_posts, make_post("notice", "aviso")
    ).isEmpty()
    assert collect_sorted_column(
        land_and_run(job, make_post("4", at=HOUR - 1)), "n_posts"
    ) == [5]
    assert collect_sorted_column(
        land_and_run(job, make_post("5", at=HOUR - 1), make_post("6", at=HOUR)),
        "n_posts",
    ) == [6]


def test_post_with_two_timestamps_counts_once_per_window(spark, tmp_path):
    job = BurstAlerts(spark, str(tmp_path), threshold=1)
    land_and_run(job, make_post("1"), make_post("2"))
    assert collect_sorted_column(
        land_and_run(job, make_post("1", at=HOUR // 2)), "n_posts"
    ) == [1, 1, 2, 2, 2, 2]


def make_day_input(job, day, run_number):
    """Build enough input to produce an output row for one day of January, with day-specific ids."""
    if job.reads is CURATED_RUN_SCHEMA:
        return [make_incident(fecha=date(2025, 1, day), run_ts=str(run_number))]
    posts = [
        make_post(str(day * 10**15 + run_number + n), at=(day - 15) * DAY)
        for n in range(3)
    ]
    return (
        [make_page(day, make_response_body(*posts))]
        if job.reads is PAGE_SCHEMA
        else posts
    )


@pytest.mark.parametrize(
    "kind", [BurstAlerts, LiveEpisodes, NewIncidents, WarehouseFeed]
)
def test_small_late_batch_reads_and_writes_only_affected_partition(
    spark, tmp_path, kind
):
    job = make_job(spark, kind, tmp_path)
    land_and_run(
        job, *(row for day in range(10, 20) for row in make_day_input(job, day, 0))
    )
    mtimes_before = get_file_mtimes(tmp_path)
    read_patch = patch.object(
        SnapshotTable, "_read", autospec=True, side_effect=SnapshotTable._read
    )
    with read_patch as read_spy, patch.object(kind, "result"):
        land_and_run(job, *make_day_input(job, 12, 1))

    read_partitions = {
        name.rpartition("/")[2]
        for call in read_spy.call_args_list
        for name in call.args[1]
    }
    written_dirs = {
        path.parent.name
        for path in get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
    }
    expected_partitions = {"part=12" if kind is NewIncidents else "part=2025-01-12"}
    assert (
        read_partitions
        == {name for name in written_dirs if name.startswith("part=")}
        == expected_partitions
    )


def test_late_post_merges_episodes_across_partitions(spark, tmp_path):
    job = LiveEpisodes(spark, str(tmp_path), grain="day")
    hourly_posts = [make_post(str(hour), at=hour * HOUR) for hour in range(72)]
    assert collect_sorted_column(
        land_and_run(job, *hourly_posts, make_post("73", at=73 * HOUR)), "n_posts"
    ) == [1, 72]
    assert collect_sorted_column(
        land_and_run(job, make_post("72", at=72 * HOUR)), "n_posts"
    ) == [74]


@pytest.mark.parametrize(
    ("lateness", "wanted"), [(None, [1, 2, 2]), ("7 days", [1, 1, 2])]
)
def test_counts_late_posts_unless_behind_watermark(spark, tmp_path, lateness, wanted):
    job = HourlyCounts(spark, str(tmp_path), lateness=lateness)
    land_and_run(
        job, make_post("1"), make_post("2", at=25 * DAY), make_post("3", at=30 * DAY)
    )
    assert (
        collect_sorted_column(
            land_and_run(job, make_post("4"), make_post("5", at=25 * DAY)), "n_posts"
        )
        == wanted
    )
