"""Streaming counts of distinct posts. Each batch rewrites only the days whose counts change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from sirenlog.errors import InvalidParameter
from sirenlog.functions.times import HOUR
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import (
    checkpoint,
    filter_without_pushdown,
    checkpoint_to_parquet,
)
from sirenlog.operators.sessions import get_time_slot
from sirenlog.parameters import require_positive
from sirenlog.rules import STANDARD_RULES, ExtractionRules
from sirenlog.schemas import TIMESTAMP, LONG, POST_SCHEMA, TEXT, record
from sirenlog.sources.partitioning import by_instant
from sirenlog.sources.snapshots import SnapshotTable
from sirenlog.streaming.job import StreamJob
from sirenlog.streaming.once import drop_local_duplicates
from sirenlog.streaming.posts import parse_valid_posts

HOURLY_SCHEMA = record(hour_start=TIMESTAMP, tipo_incidente=TEXT, n_posts=LONG)
ALERT_SCHEMA = record(
    source_username=TEXT, window_start=TIMESTAMP, window_end=TIMESTAMP, n_posts=LONG
)
SLOTTED_POST_SCHEMA = record(source_username=TEXT, slot_start=TIMESTAMP, tweet_id=TEXT)


def _upsert_max_counts(table: SnapshotTable, counts_df: DataFrame) -> None:
    """Upsert the maximum count per key. Counts never decrease, so replays are idempotent."""
    keys = [name for name in table.schema.names if name != "n_posts"]
    max_count = F.max("n_posts").alias("n_posts")
    table.merge(
        counts_df, keys, lambda combined_df: combined_df.groupBy(keys).agg(max_count)
    )


@dataclass(frozen=True)
class HourlyCounts(StreamJob):
    """Maintain distinct post counts per UTC hour and incident type in the `hourly` table.

    The state store holds both the counts and the deduplication keys, so it grows with the number of
    posts. Setting `lateness` (e.g. "60 days") adds a watermark that trails the newest post by that
    delay: older state is evicted, and posts that arrive behind the watermark are dropped.
    """

    reads = POST_SCHEMA

    rules: ExtractionRules = STANDARD_RULES
    grain: str = "day"
    lateness: str | None = None

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start = timestamp_seconds(get_time_slot(col("second"), HOUR) * HOUR).alias(
            "hour_start"
        )
        posts_df = parse_valid_posts(stream_df, self.rules).select(
            hour_start, "tipo_incidente", "tweet_id"
        )
        posts_df = drop_local_duplicates(posts_df)
        if self.lateness:
            posts_df = posts_df.withWatermark("hour_start", self.lateness)
        by_hour = posts_df.dropDuplicates().groupBy("hour_start", "tipo_incidente")
        return by_hour.agg(count("*").alias("n_posts"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        _upsert_max_counts(self._hourly(), batch_df)

    def result(self) -> DataFrame:
        return self._hourly().read()

    def _hourly(self) -> SnapshotTable:
        return self._table(
            "hourly", HOURLY_SCHEMA, by_instant("hour_start", self.grain)
        )


@dataclass(frozen=True)
class BurstAlerts(StreamJob):
    """Write a row to `alerts` per account and sliding window with at least `threshold` classified posts.

    Windows are `length` seconds long and start every `slide` seconds. The job does not use Spark's
    state store: the `slotted_posts` table holds each post once per `slide`-second time slot, and
    each batch recounts the windows around its new posts.
    """

    reads = POST_SCHEMA

    rules: ExtractionRules = STANDARD_RULES
    grain: str = "day"
    threshold: int = 5
    length: int = HOUR
    slide: int = HOUR // 4

    def __post_init__(self) -> None:
        super().__post_init__()
        require_positive(length=self.length, slide=self.slide)
        if self.length % self.slide:
            raise InvalidParameter("length must be a multiple of slide")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        posts_df = parse_valid_posts(stream_df, self.rules)
        slot_start = timestamp_seconds(
            get_time_slot(col("second"), self.slide) * self.slide
        )
        classified_df = filter_without_pushdown(
            posts_df, col("tipo_incidente") != self.rules.unmatched_type
        )
        return classified_df.withColumn("slot_start", slot_start).select(
            SLOTTED_POST_SCHEMA.names
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table(
            "slotted_posts", SLOTTED_POST_SCHEMA, by_instant("slot_start", self.grain)
        )
        incoming_df = checkpoint_to_parquet(batch_df.distinct())
        slots_df = self._slots_around(incoming_df)
        existing_df = lookup_join(
            table.read(table.partitions_of(slots_df)),
            slots_df,
            slots_df.columns,
            "semi",
        )
        posts_df = checkpoint(
            existing_df.withColumn("is_new", lit(False))
            .union(incoming_df.withColumn("is_new", lit(True)))
            .groupBy(SLOTTED_POST_SCHEMA.names)
            .agg(bool_and("is_new").alias("is_new"))
        )
        # Write alerts first: if the job stops between the writes, the posts are still new on retry.
        if not (new_df := posts_df.filter("is_new")).isEmpty():
            _upsert_max_counts(self._alerts(), self._bursts(posts_df))
            table.append(new_df)

    def result(self) -> DataFrame:
        return self._alerts().read()

    def _alerts(self) -> SnapshotTable:
        return self._table("alerts", ALERT_SCHEMA, by_instant("window_end", self.grain))

    def _slots_around(self, posts_df: DataFrame) -> DataFrame:
        """Return the time slots that share a window with any post in `posts_df`."""
        slot_start = unix_seconds("slot_start")
        max_offset = self.length - self.slide
        nearby_slots = explode(
            sequence(slot_start - max_offset, slot_start + max_offset, lit(self.slide))
        )
        return (
            posts_df.select("source_username", nearby_slots.alias("second"))
            .select("source_username", timestamp_seconds("second").alias("slot_start"))
            .distinct()
        )

    def _bursts(self, posts_df: DataFrame) -> DataFrame:
        """Return the windows whose post count meets the threshold.

        Windows that extend beyond the slots in `posts_df` may be undercounted. Posts are
        pre-aggregated by slot before slots are exploded into windows. For a post with several
        timestamps, each slot counts only toward windows that exclude the post's previous slot.
        """
        slot_start = unix_seconds("slot_start")
        prev_slot_start = lag(slot_start).over(
            Window.partitionBy("source_username", "tweet_id").orderBy(slot_start)
        )
        first_window_start = (
            greatest(slot_start - self.length, prev_slot_start) + self.slide
        )
        return (
            posts_df.select(
                "source_username",
                first_window_start.alias("first"),
                slot_start.alias("last"),
            )
            .groupBy("source_username", "first", "last")
            .count()
            .withColumn("second", explode(sequence("first", "last", lit(self.slide))))
            .groupBy(
                "source_username",
                timestamp_seconds("second").alias("window_start"),
                timestamp_seconds(col("second") + self.length).alias("window_end"),
            )
            .agg(F.sum("count").alias("n_posts"))
            .filter(col("n_posts") >= self.threshold)
        )
