"""Find all pairs of 64-bit fingerprints within a given Hamming distance.

The bits are split into m partitions with thresholds t_1..t_m, each at least -1. If the thresholds
sum to distance - m + 1, two fingerprints within the distance differ in at most t_i bits of some
partition i. Any such thresholds find every pair, so each fingerprint uses those that minimize its
estimated candidate count (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
)

from sirenlog.llm.tasks import (
    map_partitions_in_arrow,
    materialize_and_clean_shuffles,
    sum_batch_counts,
)
from sirenlog.operators.joins import lookup_join

BITS = 64
# Bit partitions are counted in slices of this many bits to bound the histogram size.
_SLICE_BITS = 11
# A probe is shuffled and sorted, which costs about as much as verifying this many candidates.
_PROBE_COST = 20
_PROBE_BATCH_SIZE = 1024
_BUCKET_KEYS = ("part", "signature")


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return each row's minimum-cost thresholds that find every pair, using dynamic programming.

    `costs[row, part, u]` is the cost of threshold u - 1. The u values chosen for a row must sum to
    the largest u.
    """
    num_rows, num_parts, num_choices = costs.shape
    min_costs = np.full((num_rows, num_choices), np.inf)
    min_costs[:, 0] = 0
    backpointers = np.zeros((num_parts, num_rows, num_choices), np.int64)
    for part in range(num_parts):
        for total in reversed(range(num_choices)):
            options = min_costs[:, total::-1] + costs[:, part, : total + 1]
            backpointers[part, :, total], min_costs[:, total] = options.argmin(
                axis=1
            ), options.min(axis=1)
    units = np.zeros((num_rows, num_parts), np.int64)
    for part in reversed(range(num_parts)):
        units[:, part] = backpointers[
            part, np.arange(num_rows), num_choices - 1 - units.sum(axis=1)
        ]
    return units - 1


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(radius + 1))


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions for uniformly distributed fingerprints."""

    def estimate_cost(num_parts: int) -> float:
        width, (units, extra) = BITS // num_parts, divmod(distance + 1, num_parts)
        num_probes = extra * _hamming_ball_size(width, units) + (
            num_parts - extra
        ) * _hamming_ball_size(width, units - 1)
        return num_probes * (_PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def partition_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, num_parts: int
) -> list[list[int]]:
    """Partition the bit positions so that correlated bits are grouped together.

    `cooccurrence[i, j]` counts the fingerprints with both bits set. Grouping confines skew to a few
    partitions, which threshold allocation can then avoid.
    """
    frequencies = cooccurrence / max(num_fingerprints, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(num_parts, 0, -1):
        partition: list[int] = []
        for _ in range(len(unassigned) // remaining):
            scores = abs_correlation[np.ix_(unassigned, partition or unassigned)].sum(
                axis=1
            )
            partition.append(unassigned.pop(scores.argmax()))
        partitions.append(partition)
    return partitions


def _split_into_slices(partition: list[int]) -> list[np.ndarray]:
    return np.array_split(partition, -(-len(partition) // _SLICE_BITS))


def _slice_values(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _build_bit_mask(positions) -> int:
    return int(np.uint64(sum(1 << bit for bit in positions)).astype(np.int64))


@dataclass(frozen=True)
class PartitionLayout:
    """Bit partitions and the statistics used to estimate their candidate counts.

    For each slice, `nearby` holds the fraction of fingerprints exactly d bits from each value.
    """

    size: int
    distance: int
    partitions: list[list[int]]
    nearby: list[np.ndarray]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one threshold per fingerprint and partition, assuming independent slices."""
        bits = to_bit_matrix(fingerprints)
        slice_stats = iter(self.nearby)
        radii = range(self.distance + 1)
        costs = np.zeros((len(bits), len(self.partitions), self.distance + 2))
        for part, partition in enumerate(self.partitions):
            distance_probs = np.eye(1, self.distance + 1)
            for positions in _split_into_slices(partition):
                slice_probs = next(slice_stats)[_slice_values(bits, positions)]
                convolved = [
                    (distance_probs[:, : d + 1] * slice_probs[:, d::-1]).sum(axis=1)
                    for d in radii
                ]
                distance_probs = np.stack(convolved, axis=1)
            probe_counts = np.array(
                [_hamming_ball_size(len(partition), radius) for radius in radii], float
            )
            costs[:, part, 1:] = (
                self.size * distance_probs.cumsum(axis=1) + _PROBE_COST * probe_counts
            )
        return allocate_thresholds(costs)

    def probes(self, batches):
        """Yield the signatures within each fingerprint's threshold for each partition."""
        for batch in batches:
            for start in range(0, len(batch), _PROBE_BATCH_SIZE):
                nodes = batch["node"].slice(start, _PROBE_BATCH_SIZE).to_numpy()
                for part, thresholds in enumerate(self.thresholds(nodes).T):
                    partition = self.partitions[part]
                    for num_flips in range(thresholds.max() + 1):
                        flip_masks = [
                            _build_bit_mask(bits)
                            for bits in combinations(partition, num_flips)
                        ]
                        query_nodes = nodes[thresholds >= num_flips]
                        signatures = (
                            query_nodes[:, None] & _build_bit_mask(partition)
                        ) ^ np.array(flip_masks, np.int64)
                        yield np.full(
                            signatures.size, part
                        ), signatures.ravel(), query_nodes.repeat(len(flip_masks))


def fit_layout(
    nodes: DataFrame, distance: int, num_parts: int | None = None
) -> PartitionLayout:
    """Fit a layout to the fingerprints in `node`, collecting only fixed-size counts to the driver."""

    def count_bit_pairs(batch):
        bits = to_bit_matrix(batch["node"].to_numpy()).astype(float)
        return (bits.T @ bits).astype(np.int64).ravel()

    num_fingerprints = nodes.count()
    cooccurrence = sum_batch_counts(nodes, count_bit_pairs, BITS * BITS).reshape(
        BITS, BITS
    )
    partitions = partition_correlated_bits(
        cooccurrence,
        num_fingerprints,
        num_parts or choose_partition_count(num_fingerprints, distance),
    )
    slices = [
        positions
        for partition in partitions
        for positions in _split_into_slices(partition)
    ]
    values = np.arange(1 << _SLICE_BITS)

    def count_slice_values(batch):
        bits = to_bit_matrix(batch["node"].to_numpy())
        values_by_slice = (_slice_values(bits, positions) for positions in slices)
        return np.concatenate(
            [
                np.bincount(observed, minlength=len(values))
                for observed in values_by_slice
            ]
        )

    histograms = sum_batch_counts(
        nodes, count_slice_values, len(slices) * len(values)
    ).reshape(len(slices), -1)
    distance_probs = np.zeros((*histograms.shape, distance + 1))
    distance_probs[:, :, 0] = histograms / max(num_fingerprints, 1)
    for bit in range(_SLICE_BITS):
        distance_probs[:, :, 1:] += distance_probs[:, values ^ (1 << bit), :-1]
    return PartitionLayout(num_fingerprints, distance, partitions, list(distance_probs))


def _xor_fold(fingerprint_col: str) -> Column:
    """XOR-fold a fingerprint to `lane_bits` bits. Folding never increases Hamming distance."""
    width = col("lane_bits")
    folded = aggregate(
        sequence(lit(0), lit(BITS - 1), width),
        lit(0).cast("long"),
        lambda acc, shift: acc.bitwiseXOR(
            call_function("shiftrightunsigned", fingerprint_col, shift)
        ),
    )
    return coalesce(pmod(folded, F.pow(2, width).cast("long")), lit(0))


def find_close_pairs(
    nodes: DataFrame,
    distance: int,
    num_parts: int | None = None,
    bucket_size: int = 256,
) -> DataFrame:
    """Return all pairs `node` > `other` of the distinct fingerprints within `distance` bits.

    A pair is emitted once per partition that finds it. A skewed bucket of n > `bucket_size`
    fingerprints, typically caused by near-duplicates, is split into about n / `bucket_size`
    sub-buckets (`lane`). A probe joins only the sub-buckets within `distance` bits of its own, which
    spreads the bucket across tasks and avoids an all-pairs comparison.
    """
    nodes = nodes.select("node")
    layout = fit_layout(nodes, distance, num_parts)
    signatures = [
        col("node").bitwiseAND(lit(_build_bit_mask(bits))) for bits in layout.partitions
    ]
    index_df = nodes.select(
        posexplode(array(*signatures)).alias(*_BUCKET_KEYS), col("node").alias("other")
    )
    sub_bucket_ids = sequence(lit(0), F.pow(2, "lane_bits").cast("int") - 1)
    skewed_buckets_df = materialize_and_clean_shuffles(
        index_df.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(col("count") > bucket_size)
        .withColumn("lane_bits", ceil(log2(col("count") / bucket_size)).cast("int"))
        .withColumn(
            "steps", F.filter(sub_bucket_ids, lambda mask: bit_count(mask) <= distance)
        )
    )
    postings_df = lookup_join(index_df, skewed_buckets_df.drop("steps"), _BUCKET_KEYS)
    probes_df = map_partitions_in_arrow(
        nodes, layout.probes, "part int, signature long, node long"
    )
    expanded_probes_df = (
        lookup_join(probes_df, skewed_buckets_df, _BUCKET_KEYS)
        .withColumn("lane", _xor_fold("node"))
        .withColumn("step", explode(coalesce("steps", array(lit(0)))))
        .select(
            *_BUCKET_KEYS, col("lane").bitwiseXOR(col("step")).alias("lane"), "node"
        )
    )
    hamming_distance = bit_count(col("node").bitwiseXOR(col("other")))
    return (
        postings_df.select(*_BUCKET_KEYS, _xor_fold("other").alias("lane"), "other")
        .join(expanded_probes_df, [*_BUCKET_KEYS, "lane"])
        .filter((col("node") > col("other")) & (hamming_distance <= distance))
        .select("node", "other")
    )
