"""Streaming jobs that ingest API response pages from the landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from sirenlog.folders import Folder
from sirenlog.operators.columns import create_empty_df
from sirenlog.operators.dedupe import keep_least
from sirenlog.operators.lineage import checkpoint_to_parquet
from sirenlog.parameters import require_text, require_timezone
from sirenlog.plans.ingest import posts_of
from sirenlog.plans.normalise import normalise
from sirenlog.rules import DEFAULT_ZONE, STANDARD_RULES, ExtractionRules
from sirenlog.schemas import (
    CURATED_SCHEMA,
    INT,
    LONG,
    PAGE_SCHEMA,
    RAW_SCHEMA,
    TEXT,
    record,
)
from sirenlog.sources.landing import bad_pages, parsed_once, read_profiles
from sirenlog.sources.partitioning import by_post_id
from sirenlog.sources.snapshots import SnapshotTable
from sirenlog.streaming.job import StreamJob
from sirenlog.streaming.once import append_batch, is_new_batch

LANDED_POST_SCHEMA = record(record(page_id=LONG, position=INT), RAW_SCHEMA)
POSTED_INCIDENT_SCHEMA = record(record(tweet_id=TEXT), CURATED_SCHEMA)


def _find_existing_ids(table: SnapshotTable, ids_df: DataFrame) -> DataFrame:
    """Return the IDs in `ids_df` that exist in the table, filtering stored IDs at the scan."""
    partition_values = collect_set(table.partitioning.value)
    partitions, min_id, max_id = ids_df.agg(
        partition_values, F.min("tweet_id"), F.max("tweet_id")
    ).first()
    stored_ids_df = table.read(partitions).select("tweet_id")
    return stored_ids_df.filter(col("tweet_id").between(min_id, max_id)).join(
        ids_df, "tweet_id", "semi"
    )


@dataclass(frozen=True)
class _PageJob(StreamJob):
    reads = PAGE_SCHEMA

    profiles: str
    zone: str = DEFAULT_ZONE

    def __post_init__(self) -> None:
        require_text(target=self.target, profiles=self.profiles)
        require_timezone(self.zone)

    def _posts(self, pages_df: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine the batch's invalid pages and return its posts, using the current profiles."""
        parsed_df = parsed_once(pages_df)
        append_batch(bad_pages(parsed_df), f"{self.target}/quarantine", batch_id)
        return posts_of(parsed_df, read_profiles(self.spark, self.profiles), self.zone)


@dataclass(frozen=True)
class IngestPages(_PageJob):
    """Append each page's posts to `raw`, and each invalid page to `quarantine`, exactly once."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch(self._posts(batch_df, batch_id), f"{self.target}/raw", batch_id)

    def result(self) -> DataFrame:
        raw_dir = Folder(self.spark, f"{self.target}/raw")
        if not raw_dir.exists():
            return create_empty_df(self.spark, LANDED_POST_SCHEMA)
        return (
            self.spark.read.schema(LANDED_POST_SCHEMA)
            .parquet(raw_dir.path)
            .drop("batch")
        )


@dataclass(frozen=True)
class NewIncidents(_PageJob):
    """Normalise the first ingested version of each post and append it to `incidents`.

    Posts without an ID or a parseable timestamp go to `rejected`. Posts are deduplicated against
    the table itself: each batch reads only the stored IDs between its own minimum and maximum ID,
    and only from the ID range partitions that it touches.
    """

    rules: ExtractionRules = STANDARD_RULES

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._incidents()
        if not is_new_batch(table, batch_id):
            return
        posts_df = checkpoint_to_parquet(self._posts(batch_df, batch_id))
        is_valid = col("tweet_id").isNotNull() & col("fecha").isNotNull()
        append_batch(posts_df.filter(~is_valid), f"{self.target}/rejected", batch_id)

        valid_df = posts_df.filter(is_valid)
        existing_ids_df = _find_existing_ids(
            table, valid_df.select("tweet_id").distinct()
        )
        deduped_df = keep_least(valid_df, ["tweet_id"], by=["page_id", "position"])
        new_df = normalise(
            deduped_df.join(existing_ids_df, "tweet_id", "anti"),
            rules=self.rules,
            keep=["tweet_id"],
        )
        table.append(new_df.withColumnRenamed("text_clean", "texto"), batch=batch_id)

    def result(self) -> DataFrame:
        return self._incidents().read()

    def _incidents(self) -> SnapshotTable:
        return self._table("incidents", POSTED_INCIDENT_SCHEMA, by_post_id())
