"""Tests that table merges are atomic and avoid unnecessary reads, shuffles and rewrites."""

from contextlib import suppress
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import udf
from sirenlog.folders import Folder
from sirenlog.functions.times import DAY
from sirenlog.loads.archive import PostArchive
from sirenlog.loads.daily_table import DailyTable
from sirenlog.schemas import CURATED_SCHEMA, POST_SCHEMA
from sirenlog.session import default_settings
from tests.compare import collect_sorted_column, collect_row_counts
from tests.rows import get_file_mtimes, make_df, make_post, format_api_timestamp


def get_shuffle_file_sizes(spark):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for local_dir in block_manager.localDirsString():
        for path in Path(local_dir).rglob("shuffle_*.data"):
            # Spark may clean up shuffle files from earlier jobs at any time.
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def test_folder_listing_handles_special_characters_and_empty_or_missing_dirs(
    spark, tmp_path
):
    names = ["a, b", "run_ts=x%2Fy", "z*"]
    for name in names:
        (tmp_path / name).mkdir()
    folder = Folder(spark, tmp_path.as_uri())
    assert (folder.names(), folder.names("z*"), folder.names("absent")) == (
        names,
        [],
        [],
    )


def test_upsert_writes_only_changed_partitions_and_replay_is_noop(spark, tmp_path):
    ids = {
        name: str(number * 10**17)
        for number, name in enumerate(["lost", "won", "joined"], 1)
    }
    archive = PostArchive(spark, str(tmp_path))
    archive.upsert(
        make_df(spark, POST_SCHEMA, [make_post(tweet_id) for tweet_id in ids.values()])
    )
    before_noop, before_update, before_insert = (
        archive.table.folders[tweet_id[:3]] for tweet_id in ids.values()
    )

    batch = [
        make_post(ids["lost"]),
        make_post(ids["won"], at=5),
        make_post(ids["joined"][:-1] + "1"),
    ]
    archive.upsert(make_df(spark, POST_SCHEMA, batch))
    folders = archive.table.folders
    assert folders["100"] == before_noop
    assert len(folders["200"]) == 1 and folders["200"] != before_update
    assert folders["300"][:-1] == before_insert

    mtimes = get_file_mtimes(tmp_path)
    archive.upsert(make_df(spark, POST_SCHEMA, batch))
    assert get_file_mtimes(tmp_path) == mtimes
    assert collect_sorted_column(archive.read(), "action") == [
        "inserted",
        "kept",
        "kept",
        "updated",
    ]


def test_upsert_without_broadcast_shuffles_archived_texts_only_once(spark, tmp_path):
    # Use synthetic random texts so that they don't compress.
    rng = Random(0)
    existing_posts = [make_post(str(n), rng.randbytes(2000).hex()) for n in range(300)]
    archive = PostArchive(spark, str(tmp_path))
    archive.upsert(make_df(spark, POST_SCHEMA, existing_posts))

    sizes_before = get_shuffle_file_sizes(spark)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archive.upsert(
            make_df(
                spark,
                POST_SCHEMA,
                [make_post("0", "editado", at=5), make_post("300", "nuevo")],
            )
        )
    shuffle_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in sizes_before
    )

    assert shuffle_bytes < 1.5 * sum(len(row["text"]) for row in existing_posts)
    unchanged_rows = [
        (row["tweet_id"], row["text"], "kept") for row in existing_posts[1:]
    ]
    assert sorted(
        archive.read().select("tweet_id", "text", "action").collect()
    ) == sorted(
        [("0", "editado", "updated"), ("300", "nuevo", "inserted"), *unchanged_rows]
    )


def test_upsert_reads_archived_texts_only_once(spark, tmp_path, monkeypatch):
    archive = PostArchive(spark, str(tmp_path))
    archive.upsert(make_df(spark, POST_SCHEMA, [make_post(str(n)) for n in range(50)]))
    read_count = spark.sparkContext.accumulator(0)
    original_read = archive.table._read

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    monkeypatch.setattr(
        archive.table,
        "_read",
        lambda folders: original_read(folders).withColumn("text", count_reads("text")),
    )
    archive.upsert(
        make_df(
            spark,
            POST_SCHEMA,
            [make_post("0", None, at=5), make_post(None), *[make_post("50", "")] * 2],
        )
    )
    assert read_count.value == 50
    changed_df = (
        archive.read().filter("action != 'kept'").select("tweet_id", "text", "action")
    )
    assert collect_row_counts(changed_df) == {
        ("0", None, "updated"): 1,
        ("50", "", "inserted"): 1,
    }


def test_non_numeric_ids_are_spread_across_partitions(spark, tmp_path):
    posts_df = make_df(spark, POST_SCHEMA, [make_post(f"x{n}") for n in range(40)])
    assert len(PostArchive(spark, str(tmp_path)).table.partitions_of(posts_df)) > 10


def test_refresh_rewrites_only_date_partitions_with_new_incidents(spark, tmp_path):
    existing_posts = [
        make_post("1", "uno"),
        make_post("2", "dos", at=DAY),
        make_post("3", "tres", at=2 * DAY),
    ]
    batch = [
        make_post("4", "tarde"),
        make_post("5", "dos", at=DAY),
        make_post("6", created_at=None),
    ]
    daily = DailyTable(spark, str(tmp_path))
    daily.rebuild(make_df(spark, POST_SCHEMA, existing_posts))
    before = daily.table.folders

    assert collect_sorted_column(
        daily.refresh(make_df(spark, POST_SCHEMA, batch)), "fecha"
    ) == [None, date(2025, 1, 15)]
    after = daily.table.folders
    assert {day for day in after if after[day] != before.get(day)} == {
        "2025-01-15",
        "none",
    }
    assert daily.refresh(make_df(spark, POST_SCHEMA, batch)).isEmpty()
    assert DailyTable(spark, str(tmp_path)).table.folders == after


def test_upsert_replaces_entire_row_only_when_ingest_ts_is_newer(spark, tmp_path):
    archive = PostArchive(spark, f"{tmp_path}/archive")
    archive.upsert(
        make_df(
            spark,
            POST_SCHEMA,
            [make_post(tweet_id, "antes") for tweet_id in ("1", "2", "3")],
        )
    )
    batch = [
        make_post("1", None, ingest_ts=format_api_timestamp(999)),
        make_post("2", "igual hora"),
        make_post("3", "viejo", ingest_ts=format_api_timestamp(0)),
        make_post("9" * 30, "nuevo"),
        make_post(None, "sin id"),
    ]
    archive.upsert(
        make_df(spark, POST_SCHEMA, batch), without_id=f"{tmp_path}/without_id"
    )
    assert sorted(archive.read().select("tweet_id", "text", "action").collect()) == [
        ("1", None, "updated"),
        ("2", "antes", "kept"),
        ("3", "antes", "kept"),
        ("9" * 30, "nuevo", "inserted"),
    ]
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/without_id"), "text"
    ) == ["sin id"]

    counts_before_replay = collect_row_counts(archive.read().drop("action"))
    archive.upsert(make_df(spark, POST_SCHEMA, batch))
    assert collect_row_counts(archive.read().drop("action")) == counts_before_replay
