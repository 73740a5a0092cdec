"""File-based streaming source and micro-batch query setup."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sirenlog.errors import raise_if_missing
from sirenlog.parameters import require_text
from sirenlog.session import default_settings, is_local

# State grows with the number of posts, so use RocksDB to keep it on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of the files under `source`, with `progress` as one job's checkpoint location.

    Without a trigger `interval` (e.g. "1 minute"), the job processes the available files and stops.
    `max_bytes` limits the micro-batch size so that a backlog is processed incrementally.
    """

    source: str
    progress: str
    format: str = "parquet"
    interval: str | None = None
    max_bytes: int | None = None

    def __post_init__(self) -> None:
        require_text(source=self.source, progress=self.progress)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame over the files that the job hasn't processed yet."""
        reader = spark.readStream.schema(schema).format(self.format)
        if self.max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes)
        with raise_if_missing(f"nothing has landed at {self.source}"):
            return reader.load(self.source).select(schema.names)

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` with each micro-batch and its batch ID.

        After a restart, the last batch may be replayed with the same ID and rows.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the settings are only needed until then.
        with default_settings(
            stream_df.sparkSession, _get_state_store_settings(stream_df.sparkSession)
        ):
            return writer.option("checkpointLocation", self.progress).start()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults to apply unless the session overrides them."""
    if not is_local(spark):
        return _ROCKSDB_STATE_SETTINGS
    # Each state partition is a RocksDB instance that every batch opens and commits, even if empty.
    num_partitions = str(spark.sparkContext.defaultParallelism)
    return {**_ROCKSDB_STATE_SETTINGS, "spark.sql.shuffle.partitions": num_partitions}
