"""Find duplicate 64-bit keys when there are about as many keys as words in the corpus.

One row per key would cost several times the size of the key, so keys are shuffled in arrays, one
per batch and key range. Duplicates within a batch are resolved map-side, before the shuffle, so
even the hottest key sends only one posting per batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from sirenlog.llm.tasks import per_group, map_partitions_in_arrow

_DUPLICATE_SCHEMA = "key long, holder long, earlier long"


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _split_first_and_duplicates(
    keys: np.ndarray, holder_ids: np.ndarray
) -> tuple[tuple, tuple]:
    """Split postings into first occurrences and duplicates, both sorted by key.

    Returns (distinct keys, minimum holder ids) and (duplicate keys, holder ids, minimum holder ids).
    """
    order = keys.argsort()
    keys, holder_ids = keys[order], holder_ids[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    min_ids = np.minimum.reduceat(holder_ids, starts)
    counts = np.diff(starts, append=len(keys))
    min_id_per_posting = min_ids.repeat(counts)
    is_duplicate = np.ones(len(keys), bool)
    min_positions = np.flatnonzero(holder_ids == min_id_per_posting)
    is_duplicate[min_positions[min_positions.searchsorted(starts)]] = False
    return (keys[starts], min_ids), (
        keys[is_duplicate],
        holder_ids[is_duplicate],
        min_id_per_posting[is_duplicate],
    )


def _iter_sorted_batches(batches):
    for batch in batches:
        key_counts = pc.list_value_length(batch["keys"]).to_numpy()
        yield _split_first_and_duplicates(
            _flatten_to_numpy(batch["keys"]),
            batch["holder"].to_numpy().repeat(key_counts),
        )


def find_duplicate_keys(df: DataFrame, range_postings: int = 500_000) -> DataFrame:
    """Return a row per occurrence of a `key` after its first, with its `holder` and an `earlier` one.

    `df` must be materialized, with a numeric `holder` id and an array of uniformly distributed
    `keys`. `earlier` is a smaller holder id, or the same id if that holder contains the key twice.
    """
    df = df.select("holder", "keys")
    num_ranges = (df.agg(F.sum(size("keys"))).first()[0] or 0) // range_postings + 1

    def find_duplicates_within_batches(batches):
        return (duplicates for _, duplicates in _iter_sorted_batches(batches))

    def pack_by_key_range(batches):
        for (keys, holder_ids), _ in _iter_sorted_batches(batches):
            range_ids, starts = np.unique(
                ((keys >> 33) + (1 << 30)) * num_ranges >> 31, return_index=True
            )
            offsets = np.append(starts, len(keys)).astype(np.int32)
            yield range_ids, *(
                pa.ListArray.from_arrays(offsets, values)
                for values in (keys, holder_ids)
            )

    def find_duplicates_across_batches(group):
        return _split_first_and_duplicates(
            _flatten_to_numpy(group["keys"]), _flatten_to_numpy(group["holders"])
        )[1]

    packed_df = map_partitions_in_arrow(
        df, pack_by_key_range, "range long, keys array<long>, holders array<long>"
    )
    cross_batch_df = per_group(
        packed_df, ["range"], find_duplicates_across_batches, _DUPLICATE_SCHEMA
    )
    return map_partitions_in_arrow(
        df, find_duplicates_within_batches, _DUPLICATE_SCHEMA
    ).union(cross_batch_df)
