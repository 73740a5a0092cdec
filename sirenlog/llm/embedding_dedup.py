"""Near-duplicate vector detection by cosine similarity, using sorted random projections.

Each pass sorts the vectors of a label by their signature, the sign bits of their projections on new
random hyperplanes, and compares each vector with the preceding `window` vectors (Charikar, 2002;
Ravichandran et al., 2005). Vectors with the same signature prefix form a bucket (`run`), and the
window expands to cover any bucket larger than itself. A pair that shares a bucket in any pass is
therefore always compared, however dense its region. Each label gets enough passes to keep the
probability of missing a pair at the threshold below `miss_rate`.

Identical vectors are deduplicated into one point. The sorted points are split into blocks, and a
task holds at most two blocks (a tile). Pairs are never shuffled: the first pass that compares a
pair updates both link counts and emits only enough edges to connect the components. Two blocks that
were both fully contained in one earlier bucket are skipped, so a dense cluster of near duplicates
is not compared again in every pass.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import acos, log, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from sirenlog.errors import InvalidParameter
from sirenlog.llm.groups import find_local_roots, with_component_leader
from sirenlog.llm.tasks import (
    per_group,
    map_partitions_in_arrow,
    materialize_and_clean_shuffles,
)
from sirenlog.llm.vectors import to_matrix, usable
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.numbering import number_in_order
from sirenlog.parameters import require_positive

_SIGNATURE_BITS = 48
_POINT_COLUMNS = ("group", "embedding")


@lru_cache(maxsize=256)
def _generate_hyperplanes(seed: int, sweep: int, width: int) -> np.ndarray:
    return np.random.default_rng([seed, sweep]).standard_normal(
        (width, _SIGNATURE_BITS)
    )


@dataclass(frozen=True)
class SortedNeighbourhood:
    """Cosine similarity threshold and search parameters for the sorted neighbourhood method."""

    threshold: float = 0.93
    window: int = 128
    miss_rate: float = 1e-4
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        require_positive(window=self.window, block_rows=self.block_rows)
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise InvalidParameter("threshold and miss_rate must lie between 0 and 1")

    def effort(self, num_points: Column) -> list[Column]:
        """Return the prefix length (`leading`) and pass count (`sweeps`) for a label of this size.

        The prefix length is chosen so that uniformly distributed points form buckets that fit in
        one window.
        """
        prefix_bits = greatest(ceil(log2(num_points / self.window)), lit(0)).cast("int")
        collision_prob = F.pow(1 - acos(self.threshold) / pi, prefix_bits)
        sweeps = when(
            prefix_bits > 0, ceil(log(self.miss_rate) / log1p(-collision_prob))
        ).otherwise(1)
        return [prefix_bits.alias("leading"), sweeps.cast("int").alias("sweeps")]

    def block(self, place: str) -> Column:
        """Return the block index for the sort position in the column named by `place`."""
        return expr(f"{place} div {self.block_rows}")

    def sort_keys(self, batches):
        """Yield the integer signature and its prefix (the bucket) for each point and pass."""
        bit_weights = 1 << np.arange(_SIGNATURE_BITS)[::-1]
        for batch in batches:
            widths = pc.list_value_length(batch["embedding"])
            for width in widths.unique().to_pylist():
                points = batch.filter(pc.equal(widths, width))
                vectors = to_matrix(points["embedding"])
                sweeps = points["sweeps"].to_numpy()
                for sweep in range(sweeps.max()):
                    active_points = points.drop_columns("embedding").filter(
                        sweeps > sweep
                    )
                    sign_bits = (
                        vectors[sweeps > sweep]
                        @ _generate_hyperplanes(self.seed, sweep, width)
                        > 0
                    )
                    signatures = sign_bits @ bit_weights
                    buckets = signatures >> (
                        _SIGNATURE_BITS - active_points["leading"].to_numpy()
                    )
                    id_columns = active_points.select(
                        ["group", "first", "node"]
                    ).columns
                    yield *id_columns, np.full(
                        len(signatures), sweep
                    ), signatures, buckets

    def compare(self, tile: pa.Table) -> tuple:
        """Return each newly linked node in a tile, its count of new links and its local root."""
        tile = tile.sort_by("place")
        sweep, early_block, late_block = (
            tile[n][0].as_py() for n in ("sweep", "early", "late")
        )
        positions = to_matrix(tile["places"], np.int64).T
        window_starts = to_matrix(tile["sinces"], np.int64).T
        vectors = to_matrix(tile["embedding"])
        norms = np.sqrt((vectors**2).sum(axis=1))
        early_end = positions[sweep].searchsorted((early_block + 1) * self.block_rows)
        late_start = positions[sweep].searchsorted(late_block * self.block_rows)

        def is_compared_in(
            sweep_index: int, a: np.ndarray, b: np.ndarray
        ) -> np.ndarray:
            position = positions[sweep_index]
            window_start = window_starts[sweep_index]
            return np.maximum(window_start[a], window_start[b]) <= np.minimum(
                position[a], position[b]
            )

        edges = [np.empty((2, 0), np.int64)]
        for start in range(late_start, len(tile), self.window):
            late = slice(start, start + self.window)
            early_start = positions[sweep].searchsorted(
                window_starts[sweep, late].min()
            )
            early = slice(early_start, min(late.stop, early_end))
            similarities = (
                vectors[early] @ vectors[late].T / np.outer(norms[early], norms[late])
            )
            pairs = np.array(np.nonzero(similarities >= self.threshold)) + [
                [early_start],
                [start],
            ]
            pairs = pairs[:, (pairs[0] < pairs[1]) & is_compared_in(sweep, *pairs)]
            for prior_sweep in range(sweep if pairs.size else 0):
                pairs = pairs[:, ~is_compared_in(prior_sweep, *pairs)]
            edges.append(pairs)
        a, b = np.concatenate(edges, axis=1)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
            b, copies[a], len(tile)
        )
        has_links = link_counts > 0
        roots = find_local_roots(len(tile), a, b)
        return (
            nodes[has_links],
            link_counts[has_links].astype(int),
            nodes[roots[has_links]],
        )


def _compute_windows(points_df: DataFrame, method: SortedNeighbourhood) -> DataFrame:
    """Compute the `windows` of each `node`: its sort position and window bounds in every pass."""
    search_params_df = points_df.groupBy("group").agg(*method.effort(count("*")))
    sort_keys_df = map_partitions_in_arrow(
        lookup_join(points_df, search_params_df, ["group"], "inner"),
        method.sort_keys,
        "group string, first long, node long, sweep int, signs long, run long",
    )
    sort_columns = [col(name) for name in ("sweep", "group", "signs", "first", "node")]
    ranked_df = number_in_order(
        materialize_and_clean_shuffles(sort_keys_df), "place", sort_columns
    ).rows
    bucket_key = ["sweep", "group", "run"]
    buckets_df = ranked_df.groupBy(*bucket_key).agg(
        F.min("place").alias("start"), F.max("place").alias("end")
    )
    window_start = least("start", greatest(col("place") - method.window, lit(0))).alias(
        "since"
    )
    window_end = greatest("end", col("place") + method.window).alias("until")
    windows = sort_array(
        collect_list(struct("sweep", "place", window_start, window_end))
    )
    return (
        lookup_join(ranked_df, buckets_df, bucket_key, "inner")
        .groupBy("node")
        .agg(windows.alias("windows"))
    )


def _find_redundant_tiles(
    windows_df: DataFrame, method: SortedNeighbourhood
) -> DataFrame:
    """Find the tiles in large buckets whose pairs were all compared in a single earlier pass."""
    block = method.block
    spans_df = (
        windows_df.select("windows", inline("windows"))
        .withColumn("before", explode(F.slice("windows", 1, "sweep")))
        .filter(col("until") - col("since") > method.block_rows + 2 * method.window)
        .groupBy(
            "sweep", block("place").alias("block"), col("before.sweep").alias("during")
        )
        .agg(
            count("*").alias("points"),
            F.min(block("since")).alias("reach"),
            F.max("before.since").alias("since"),
            F.min("before.place").alias("place"),
        )
    )
    covered_df = spans_df.filter(
        (col("points") == method.block_rows) & (col("since") <= col("place"))
    )
    early_df = covered_df.select(
        "sweep", "during", col("block").alias("early"), struct("*").alias("a")
    )
    paired_block = explode(sequence("reach", "block")).alias("early")
    late_df = covered_df.select("sweep", "during", paired_block, struct("*").alias("b"))
    return (
        early_df.join(late_df, ["sweep", "during", "early"])
        .filter(greatest("a.since", "b.since") <= least("a.place", "b.place"))
        .select("sweep", "early", col("b.block").alias("late"))
        .distinct()
    )


def _assign_tiles(points_df: DataFrame, method: SortedNeighbourhood) -> DataFrame:
    """Replicate each point to every non-redundant tile (block pair) that its windows overlap."""
    block = method.block
    windows_df = materialize_and_clean_shuffles(_compute_windows(points_df, method))
    tiles_df = (
        points_df.join(windows_df, "node")
        .select("*", inline("windows"))
        .withColumn("facing", explode(sequence(block("since"), block("until"))))
        .select(
            *points_df.drop("first").columns,
            "sweep",
            "place",
            least("facing", block("place")).alias("early"),
            greatest("facing", block("place")).alias("late"),
            col("windows.place").alias("places"),
            col("windows.since").alias("sinces"),
        )
    )
    redundant_df = materialize_and_clean_shuffles(
        _find_redundant_tiles(windows_df, method)
    )
    return lookup_join(tiles_df, redundant_df, redundant_df.columns, "anti")


def _compare_tiles(points_df: DataFrame, method: SortedNeighbourhood) -> DataFrame:
    tiles_df = _assign_tiles(points_df, method)
    tile_key = ["sweep", "group", "early", "late"]
    return materialize_and_clean_shuffles(
        per_group(
            tiles_df, tile_key, method.compare, "node long, reached long, other long"
        )
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    within: str | None = "label",
    method: SortedNeighbourhood = SortedNeighbourhood(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings`.

    Vectors are linked only if they have the same dimension and, unless `within` is None, the same
    non-null value in that column. `n_links` counts the other directly linked rows, `component_id`
    is the smallest id in the connected component, and `kept` is true if that is the row's own id.
    Duplicate rows are linked to each other. Vectors that are null, zero or contain non-finite
    values have no links and are kept, as are rows with a null id, whose component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    label = col(within).cast("string") if within else lit("")
    group_key = when(usable(), concat(size("embedding"), lit(" "), label)).alias(
        "group"
    )
    vectors_df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), group_key, "embedding"
    )
    # Materialise before use so that a task retry can't assign a point a different node id.
    points_df = materialize_and_clean_shuffles(
        vectors_df.filter(col("group").isNotNull())
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    matches_df = _compare_tiles(points_df, method)
    link_counts_df = matches_df.groupBy("node").agg(F.sum("reached").alias("reached"))
    clustered_df = with_component_leader(
        points_df, matches_df.select("node", "other")
    ).join(link_counts_df, "node", "left")
    n_links = coalesce("reached", lit(0)) + coalesce("copies", lit(1)) - 1
    component_id = coalesce("leader", "vec_id")
    return (
        lookup_join(vectors_df, clustered_df, _POINT_COLUMNS)
        .select("vec_id", n_links.alias("n_links"), component_id.alias("component_id"))
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )
