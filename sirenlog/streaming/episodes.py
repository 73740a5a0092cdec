"""Incremental sessionization of posts into episodes, with support for out-of-order arrival.

Spark's built-in session windows either drop posts behind a watermark or re-emit every session in
each batch, and they shuffle all posts for a key to one task. This job uses persisted tables
instead, and updates only the episodes that a batch extends, merges or creates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    sequence,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from sirenlog.functions.times import DAY
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import filter_without_pushdown, checkpoint_to_parquet
from sirenlog.operators.sessions import (
    get_time_slot,
    aggregate_by_slot,
    with_session_start,
)
from sirenlog.rules import EPISODE_GAP_SECONDS, STANDARD_RULES, ExtractionRules
from sirenlog.schemas import TIMESTAMP, LONG, POST_SCHEMA, TEXT, record
from sirenlog.sources.partitioning import by_instant
from sirenlog.sources.snapshots import SnapshotTable
from sirenlog.streaming.job import StreamJob
from sirenlog.streaming.once import is_new_batch
from sirenlog.streaming.posts import parse_valid_posts

_EPISODE_KEY_SCHEMA = record(source_username=TEXT, place=TEXT)
SIGHTING_SCHEMA = record(_EPISODE_KEY_SCHEMA, posted_at=TIMESTAMP, tweet_id=TEXT)
EPISODE_SCHEMA = record(
    _EPISODE_KEY_SCHEMA, started_at=TIMESTAMP, ended_at=TIMESTAMP, n_posts=LONG
)

_EPISODE_KEYS = _EPISODE_KEY_SCHEMA.names


def _max_episode_seconds(episodes_table: SnapshotTable) -> int:
    """Return the duration of the longest stored episode, in seconds."""
    return episodes_table.notes.get("longest", 0)


@dataclass(frozen=True)
class LiveEpisodes(StreamJob):
    """Maintain the `episodes` table, storing each post's place and time in `sightings` for recounts."""

    reads = POST_SCHEMA

    gap: int = EPISODE_GAP_SECONDS
    rules: ExtractionRules = STANDARD_RULES
    grain: str = "day"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        posts_df = parse_valid_posts(stream_df, self.rules)
        return filter_without_pushdown(posts_df, col("place").isNotNull()).select(
            SIGHTING_SCHEMA.names
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        episodes_table = self._episodes()
        if not is_new_batch(episodes_table, batch_id):
            return
        sightings_table = self._table(
            "sightings", SIGHTING_SCHEMA, by_instant("posted_at", self.grain)
        )
        incoming_df = checkpoint_to_parquet(batch_df.distinct())
        if is_new_batch(sightings_table, batch_id):
            sightings_table.append(incoming_df, batch=batch_id)

        changed_df = checkpoint_to_parquet(
            self._changed_slots(
                incoming_df, self._within_reach(episodes_table, incoming_df)
            )
        )
        slot_start = col("slot") * self.gap
        slot_end = (col("slot") + 1) * self.gap - 1
        slot_bounds = explode(
            array(timestamp_seconds(slot_start), timestamp_seconds(slot_end))
        )
        affected_partitions = sightings_table.partitions_of(
            changed_df.select(slot_bounds.alias("posted_at"))
        )
        recounted_df = (
            self._by_slot(
                sightings_table.read(affected_partitions),
                "posted_at",
                changed_df,
                "inner",
            )
            .groupBy(*_EPISODE_KEYS, "started_at", "ended_at")
            .agg(count_distinct("tweet_id").alias("n_posts"))
        )
        unchanged_df = self._by_slot(
            episodes_table.read(affected_partitions), "started_at", changed_df, "anti"
        )
        max_duration = F.max(unix_seconds("ended_at") - unix_seconds("started_at"))
        max_seconds = max(
            changed_df.agg(zeroifnull(max_duration)).first()[0],
            _max_episode_seconds(episodes_table),
        )
        episodes_table.write(
            unchanged_df.unionByName(recounted_df),
            affected_partitions,
            batch=batch_id,
            longest=max_seconds,
        )

    def result(self) -> DataFrame:
        return self._episodes().read()

    def _episodes(self) -> SnapshotTable:
        return self._table(
            "episodes", EPISODE_SCHEMA, by_instant("started_at", self.grain)
        )

    def _within_reach(
        self, episodes_table: SnapshotTable, incoming_df: DataFrame
    ) -> DataFrame:
        """Return the episodes matching the batch's keys, pruned to partitions its posts could affect."""
        posted_seconds = unix_seconds("posted_at")
        min_start = (
            F.min(posted_seconds) - self.gap - _max_episode_seconds(episodes_table)
        )
        max_start = F.max(posted_seconds) + self.gap
        days = sequence(
            get_time_slot(min_start, DAY), get_time_slot(max_start, DAY)
        ).alias("days")
        start_days_df = (
            incoming_df.groupBy(get_time_slot(posted_seconds, DAY))
            .agg(days)
            .select(explode("days").alias("day"))
            .select(timestamp_seconds(col("day") * DAY).alias("started_at"))
        )
        candidates_df = episodes_table.read(episodes_table.partitions_of(start_days_df))
        return lookup_join(
            candidates_df,
            incoming_df.select(_EPISODE_KEYS).distinct(),
            _EPISODE_KEYS,
            "semi",
        )

    def _changed_slots(
        self, incoming_df: DataFrame, episodes_df: DataFrame
    ) -> DataFrame:
        """Return the updated bounds of each episode that gains a post, with one row per time slot.

        A slot belongs to at most one episode per key, so sightings and superseded episodes can be
        matched to their new episode with an equi-join.
        """
        existing_df = episodes_df.select(
            *_EPISODE_KEYS,
            unix_seconds("started_at").alias("first_second"),
            unix_seconds("ended_at").alias("last_second"),
        )
        new_df = aggregate_by_slot(
            incoming_df.withColumn("second", unix_seconds("posted_at")),
            _EPISODE_KEYS,
            self.gap,
        )
        start, end = col("session_start"), col("end")
        slots = sequence(get_time_slot(start, self.gap), get_time_slot(end, self.gap))
        return (
            with_session_start(
                new_df.unionByName(existing_df, allowMissingColumns=True),
                _EPISODE_KEYS,
                self.gap,
            )
            .groupBy(*_EPISODE_KEYS, start)
            .agg(F.max("last_second").alias("end"), count("slot").alias("new_slots"))
            .filter(col("new_slots") > 0)
            .select(
                *_EPISODE_KEYS,
                timestamp_seconds(start).alias("started_at"),
                timestamp_seconds(end).alias("ended_at"),
                explode(slots).alias("slot"),
            )
        )

    def _by_slot(
        self, df: DataFrame, timestamp_col: str, changed_df: DataFrame, how: str
    ) -> DataFrame:
        slotted_df = df.withColumn(
            "slot", get_time_slot(unix_seconds(timestamp_col), self.gap)
        )
        return lookup_join(slotted_df, changed_df, [*_EPISODE_KEYS, "slot"], how).drop(
            "slot"
        )
