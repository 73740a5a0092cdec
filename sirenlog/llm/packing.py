"""Pack document pieces into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths. Each piece, longest first, is assigned to the best-fitting sequence with
enough capacity in all three (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Pieces are hash-partitioned into shards of bounded size, so each shard has the same length
distribution. Only the lengths are shuffled to the packing tasks.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from sirenlog.errors import InvalidParameter
from sirenlog.llm.documents import unwrap_rows, wrap_rows
from sirenlog.llm.tasks import per_group, materialize_and_clean_shuffles
from sirenlog.parameters import require_positive

FIT_RULES = ("norm", "dot")


@dataclass(frozen=True)
class Packer:
    """Bin packer configured with sequence capacities and a best-fit rule.

    `documents` and `attention` default to the maximum that `tokens` allows. Capacities are
    normalized to one and weighted by `weights`. The `norm` rule picks the sequence with the smallest
    residual norm, and `dot` the one whose residual has the smallest dot product with the piece.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"

    def __post_init__(self):
        require_positive(
            **dict(zip(("tokens", "documents", "attention"), self.capacity))
        )
        if self.rule not in FIT_RULES:
            raise InvalidParameter(
                f"rule must be one of {', '.join(FIT_RULES)}, not {self.rule!r}"
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The (tokens, documents, attention) capacity of an empty sequence."""
        documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum number of tokens in a single piece."""
        return min(self.tokens, isqrt(self.capacity[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and offset. The id is the index of the first piece."""
        if not np.all((lengths >= 0) & (lengths <= self.longest_piece)):
            raise InvalidParameter(
                f"every piece must have 0 to {self.longest_piece} tokens"
            )
        capacity = np.array(self.capacity, float)
        scale = np.array(self.weights) / capacity**2
        demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)
        min_demand = demands.min(axis=0)
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        remaining = np.empty((3, len(lengths)))
        open_ids = np.empty(len(lengths), np.int64)
        num_open = 0
        for piece in np.argsort(-lengths, kind="stable"):
            demand = demands[piece]
            slot = self._tightest(remaining[:, :num_open], demand, scale)
            if slot is None:
                slot, num_open = num_open, num_open + 1
                remaining[:, slot], open_ids[slot] = capacity, piece
            sequence_ids[piece], offsets[piece] = (
                open_ids[slot],
                self.tokens - remaining[0, slot],
            )
            remaining[:, slot] -= demand
            if (remaining[:, slot] < min_demand).any():
                num_open -= 1
                remaining[:, slot], open_ids[slot] = (
                    remaining[:, num_open],
                    open_ids[num_open],
                )
        return sequence_ids, offsets

    def _tightest(
        self, remaining: np.ndarray, demand: np.ndarray, scale: np.ndarray
    ) -> int | None:
        slots = np.flatnonzero(remaining[0] >= demand[0])
        slots = slots[
            (remaining[1, slots] >= demand[1]) & (remaining[2, slots] >= demand[2])
        ]
        if not len(slots):
            return None
        residuals = remaining[:, slots] - demand[:, None]
        slack = (
            scale @ residuals**2
            if self.rule == "norm"
            else (scale * demand) @ residuals
        )
        return slots[slack.argmin()]


def pack(
    pieces: DataFrame, packer: Packer = Packer(), shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece of `length` tokens a `sequence_id` and a contiguous `offset` within it.

    Every row, including duplicates, is assigned exactly once and keeps its other columns. A null
    length is treated as zero, and a length above `packer.longest_piece` fails the job. Pieces of
    equal length are processed in input order. Empty input produces empty output.
    """
    require_positive(shard_pieces=shard_pieces)
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    # Materialize first so that a task retry can't assign a piece a different row id.
    numbered_df = materialize_and_clean_shuffles(
        wrap_rows(pieces, monotonically_increasing_id().alias("number"), length)
    )
    num_shards = numbered_df.count() // shard_pieces + 1

    def pack_shard(shard):
        shard = shard.sort_by("number")
        row_ids = shard["number"].to_numpy()
        sequence_ids, offsets = packer.place(shard["length"].to_numpy())
        return row_ids, row_ids[sequence_ids], offsets

    sharded_df = numbered_df.select(
        "number", "length", pmod(xxhash64("number"), num_shards).alias("shard")
    )
    assignments_df = per_group(
        sharded_df, ["shard"], pack_shard, "number long, sequence_id long, offset long"
    )
    return unwrap_rows(
        numbered_df.join(assignments_df, "number"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
