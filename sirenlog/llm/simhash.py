"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002).

Texts are scanned once. Later stages operate on distinct fingerprints, so any number of exact
duplicates collapses to a single node in the search.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws
from xxhash import xxh64_intdigest

from sirenlog.errors import InvalidParameter
from sirenlog.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    document_sort_key,
    unwrap_rows,
    utf8_bytes,
    wrap_rows,
)
from sirenlog.llm.groups import with_component_leader
from sirenlog.llm.pigeonhole import BITS, to_bit_matrix, find_close_pairs
from sirenlog.llm.tasks import make_row_udf, materialize_and_clean_shuffles
from sirenlog.operators.joins import lookup_join
from sirenlog.parameters import require_positive

# Process shingles in batches of this size so that per-bit counts cannot overflow uint16.
_VOTE_BATCH_SIZE = 65_535


@dataclass(frozen=True)
class SimHash:
    """Fingerprint settings and the maximum Hamming distance between near-duplicates."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self):
        require_positive(shingle_words=self.shingle_words)
        if not 0 <= self.max_distance < BITS:
            raise InvalidParameter(f"max_distance must be from 0 to {BITS - 1}")

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer.

        Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is
        treated as one shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        votes = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            votes += to_bit_matrix(hashes[start : start + _VOTE_BATCH_SIZE]).sum(
                axis=0, dtype=np.uint16
            )
        return int(
            np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0]
        )


def _compute_fingerprints(docs: DataFrame, config: SimHash) -> DataFrame:
    fingerprint_udf = make_row_udf(docs.sparkSession, config.fingerprint, "long")
    return materialize_and_clean_shuffles(
        docs.select(*identity_columns(), fingerprint_udf(utf8_bytes()).alias("node"))
    )


def _find_component_leaders(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    nodes = materialize_and_clean_shuffles(
        fingerprints.groupBy("node").agg(F.min(document_sort_key()).alias("first"))
    )
    return with_component_leader(nodes, find_close_pairs(nodes, config.max_distance))


def assign_near_duplicate_groups(
    docs: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    `component_id` is the smallest id in the document's connected component, including its own. Null
    texts and texts with no words have fingerprint zero and are matched like any other. Rows that
    share an id are fingerprinted independently. Rows with a null id are also matched; a group of
    only such rows has a null `component_id`. Other columns are ignored, and empty input produces
    empty output.
    """
    fingerprints = _compute_fingerprints(docs, config)
    return lookup_join(
        fingerprints, _find_component_leaders(fingerprints, config), ["node"], "inner"
    ).select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `assign_near_duplicate_groups`.

    The row with the smallest id is kept; a null id is kept only if the group has no other id. Ties
    between rows with the same id and text are broken arbitrarily.
    """
    leaders = _find_component_leaders(
        _compute_fingerprints(docs, config), config
    ).filter(col("first") == col("leader"))
    # Rows are partially deduplicated before the shuffle; a plain key lets the join reuse that shuffle.
    join_key = concat_ws(" ", *IDENTITY_COLUMNS).alias("document")
    leader_keys = leaders.select("leader.*").select(join_key)
    distinct_docs = (
        wrap_rows(docs, *identity_columns())
        .select("row", join_key)
        .dropDuplicates(["document"])
    )
    return unwrap_rows(distinct_docs.join(leader_keys, "document", "semi"))
