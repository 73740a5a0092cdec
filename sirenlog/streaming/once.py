"""Deduplication and idempotent write helpers for exactly-once stream processing."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sirenlog.folders import Folder
from sirenlog.sources.snapshots import SnapshotTable

# Number of most frequent rows that each task caches between Arrow batches.
_DEDUP_CACHE_SIZE = 256


def drop_local_duplicates(stream_df: DataFrame) -> DataFrame:
    """Drop duplicates that are frequent or close together within a task. Other duplicates remain.

    Streaming `dropDuplicates` shuffles rows without pre-aggregation, sending all copies of a row to
    one task. This reduces that skew: like a partial aggregate, each task emits a frequent row once.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = []
        for batch in batches:
            columns = batch.schema.names
            incoming = pa.table(batch).append_column("_seen", pa.repeat(0, len(batch)))
            groups = (
                pa.concat_tables([*cache, incoming], promote_options="default")
                .group_by(columns, use_threads=False)
                .aggregate([("_seen", "sum"), ("_seen", "count")])
            )
            distinct_rows = groups.select(columns)
            counts = pc.add(groups["_seen_sum"], groups["_seen_count"])
            yield from distinct_rows.filter(
                pc.equal(groups["_seen_sum"], 0)
            ).to_batches()
            top_indices = pc.array_sort_indices(counts, order="descending")[
                :_DEDUP_CACHE_SIZE
            ]
            cache = [distinct_rows.append_column("_seen", counts).take(top_indices)]

    return stream_df.mapInArrow(deduplicate_partition, stream_df.schema)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write `df` to its batch partition under `path`, unless that partition is already committed."""
    folder = Folder(df.sparkSession, path)
    partition_dir = f"batch={batch_id}"
    if not folder.exists(f"{partition_dir}/_SUCCESS"):
        df.write.mode("overwrite").parquet(folder / partition_dir)


def is_new_batch(table: SnapshotTable, batch_id: int) -> bool:
    """Return whether `batch_id` is newer than the last `batch` recorded in the table's metadata."""
    return table.notes.get("batch", -1) < batch_id
