"""Fuzzy matching of spellings at edit distance one, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    substr,
    when,
    xxhash64,
)

# Strings are compared in segments of this many characters, so the cost is not quadratic in their
# length.
SEGMENT_LENGTH = 128

# Strings are shuffled as 128-bit hashes, split across two columns.
_HASH_COLUMNS = ("high", "low")

_UNSEGMENTED = 0


def find_single_edit_edges(
    spellings: DataFrame,
    node_col: str,
    text_col: str,
    within: Sequence[str] = (),
    stretch: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all single-edit pairs.

    An edit inserts, deletes or substitutes one character that is not an ASCII digit, so numbers
    never change. Only rows with equal `within` values are connected, and `text_col` must be unique
    in each such group. `stretch` is the segment length.

    Each spelling is bucketed by its own value and by each of its single-character deletion
    variants. Spellings that yield the same variant at the same position differ by a substitution,
    and those whose variant is itself a spelling differ from it by an insertion. Each is linked to
    one representative of its bucket rather than to every member. Bucket size is bounded by the
    segment length times the alphabet size.
    """
    delete_pos = col("cut")
    characters = concat(array(lit("")), regexp_extract_all("stretch", lit("(?s)."), 0))
    variant = concat(left("stretch", delete_pos - 1), substr("stretch", delete_pos + 1))
    variant_hashes = (
        _split_into_segments(spellings, node_col, text_col, within, stretch)
        .select("*", posexplode(characters).alias("cut", "character"))
        .filter(~col("character").between("0", "9"))
        .select(
            "node",
            "cut",
            *(
                xxhash64(hash_col, variant).alias(hash_col)
                for hash_col in _HASH_COLUMNS
            ),
        )
    )
    insertion_match = F.min(when(delete_pos == _UNSEGMENTED, col("node"))).over(
        Window.partitionBy(*_HASH_COLUMNS)
    )
    substitution_match = F.min("node").over(Window.partitionBy(*_HASH_COLUMNS, "cut"))
    edges = variant_hashes.select(
        "node", coalesce(insertion_match, substitution_match).alias("other")
    )
    return edges.filter(col("node") != col("other"))


def _split_into_segments(
    spellings: DataFrame,
    node_col: str,
    text_col: str,
    within: Sequence[str],
    segment_length: int,
) -> DataFrame:
    """Return one row per segment (`stretch`) of each spelling, with a hash of the surrounding text.

    Spellings one edit apart differ in one segment and share that hash. Every segment but the last
    is also emitted one character longer, to match a spelling with a deletion in that segment.
    """
    length = F.length(text_col)
    start = col("start")
    width = col("width")
    widths = when(
        start + segment_length < length, lit([segment_length, segment_length + 1])
    ).otherwise(lit([segment_length]))
    context_cols = [*within, left(text_col, start), substr(text_col, start + width + 1)]
    return (
        spellings.withColumn(
            "start", explode(sequence(lit(0), length, lit(segment_length)))
        )
        .withColumn("width", explode(widths))
        .select(
            col(node_col).alias("node"),
            substr(text_col, start + 1, width).alias("stretch"),
            *(
                xxhash64(lit(hash_col), *context_cols).alias(hash_col)
                for hash_col in _HASH_COLUMNS
            ),
        )
    )
