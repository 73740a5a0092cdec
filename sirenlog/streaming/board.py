"""Streaming job that tracks the latest dispatch time and location of each unit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer

from sirenlog.operators.dedupe import keep_greatest
from sirenlog.plans.readings import with_parsed_fields
from sirenlog.rules import STANDARD_RULES, ExtractionRules
from sirenlog.schemas import TIMESTAMP, POST_SCHEMA, TEXT, record
from sirenlog.sources.partitioning import by_hash
from sirenlog.sources.snapshots import SnapshotTable
from sirenlog.streaming.job import StreamJob
from sirenlog.streaming.posts import parse_valid_posts

BOARD_SCHEMA = record(
    source_username=TEXT,
    unidad=TEXT,
    last_at=TIMESTAMP,
    tweet_id=TEXT,
    tipo_incidente=TEXT,
    place=TEXT,
)

_UNIT_KEYS = ("source_username", "unidad")
_RECENCY_COLUMNS = ("last_at", "tweet_id", "ingest_ts", "text")


def _get_latest_calls(calls: DataFrame) -> DataFrame:
    return keep_greatest(calls, _UNIT_KEYS, by=_RECENCY_COLUMNS)


@dataclass(frozen=True)
class UnitBoard(StreamJob):
    """Upsert each unit's latest call into the `board` table.

    Stored rows include the tie-breaker columns, so a late or duplicate post cannot overwrite a more
    recent call. Table size scales with the number of units, not the number of posts.
    """

    reads = POST_SCHEMA

    rules: ExtractionRules = STANDARD_RULES
    buckets: int = 8

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        posts_df = parse_valid_posts(stream_df, self.rules).withColumnRenamed(
            "posted_at", "last_at"
        )
        return posts_df.withColumn("unidad", explode_outer("codes")).select(
            *_UNIT_KEYS, *_RECENCY_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = _get_latest_calls(batch_df.filter(col("unidad").isNotNull()))
        self._board().merge(
            with_parsed_fields(latest_df, self.rules), _UNIT_KEYS, _get_latest_calls
        )

    def result(self) -> DataFrame:
        return self._board().read().select(BOARD_SCHEMA.names)

    def _board(self) -> SnapshotTable:
        storage_schema = record(BOARD_SCHEMA, ingest_ts=TEXT, text=TEXT)
        return self._table(
            "board", storage_schema, by_hash(_UNIT_KEYS[:1], self.buckets)
        )
