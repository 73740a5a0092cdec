"""Exact substring deduplication across a corpus, using relative Lempel-Ziv parsing.

A window is `window` consecutive words of one document, split on ASCII whitespace. A word is removed
if a window covering it also occurs earlier: in a document with a smaller id, or in the same one.

1. A window's seed is its minimizer, the smallest hash of its shorter word n-grams. Equal windows
   have equal seeds, so text whose seeds are unique in the corpus is pruned at a seventh of the cost.
2. The remaining text is split into bounded-length blocks, each indexed by its window hashes.
3. For each window of a block that also occurs in an earlier block, the index returns one such block
   as a reference. The block is greedily factorized against each reference (Kuruppu, Puglisi and
   Zobel, 2010), and factors at least one window long are the duplicate spans.

Hashes only select the references; factorization compares the actual words. A 64-bit hash collision
therefore cannot remove a word, and at worst causes one window to be missed. However often a passage
occurs, each occurrence is compared with only one reference.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    struct,
)
from xxhash import xxh3_64_intdigest

from sirenlog.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    document_sort_key,
    unwrap_rows,
    utf8_bytes,
    wrap_rows,
)
from sirenlog.llm.postings import find_duplicate_keys
from sirenlog.llm.tasks import make_row_udf, materialize_and_clean_shuffles
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.numbering import number_in_order
from sirenlog.parameters import require_positive

# A block id is the document's rank followed by this many bits for the block's index in the document.
_BLOCK_BITS = 26
_BLOCKS_SCHEMA = "array<struct<start:long, words:binary, keys:array<long>>>"
_FACTORS_SCHEMA = "array<struct<at:long, length:long, source_at:long>>"


def _find_true_runs(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end of each run of true values."""
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class FactorizationConfig:
    """The minimum factor length in words and the maximum number of windows per reference block."""

    window: int = 20
    block_windows: int = 512

    def __post_init__(self):
        require_positive(window=self.window, block_windows=self.block_windows)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return _hash_words(
            [b"%d" % position for position in range(self.window)]
        ) | np.uint64(1)

    def _sequences(self, word_hashes: np.ndarray, length: int) -> np.ndarray:
        """Hash each n-gram of `length` words."""
        return np.correlate(word_hashes, self._multipliers[:length]).view(np.int64)

    def _window_seeds(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's seed and the n-gram hashes that the seeds are selected from."""
        words_covered = max(1, 2 * self.window // 5)
        seeds = ngram_hashes = self._sequences(word_hashes, words_covered)
        ngrams_covered = 1
        while words_covered < self.window:
            step = min(ngrams_covered, self.window - words_covered)
            seeds = np.minimum(seeds[:-step], seeds[step:])
            ngrams_covered = ngrams_covered + step
            words_covered = words_covered + step
        return seeds, ngram_hashes

    def seeds(self, text: bytes) -> np.ndarray:
        """Return the distinct seeds of a text, listing twice any that repeat within it."""
        words = text.split()
        if len(words) < self.window:
            return np.empty(0, np.int64)
        seeds, ngram_hashes = self._window_seeds(_hash_words(words))
        seeds = np.unique(np.append(seeds[1:][seeds[1:] != seeds[:-1]], seeds[0]))
        ngram_hashes = np.sort(ngram_hashes)
        counts = ngram_hashes.searchsorted(seeds, "right") - ngram_hashes.searchsorted(
            seeds
        )
        return np.concatenate([seeds, seeds[counts > 1]])

    def blocks(self, text: bytes, shared_seeds: list[int]) -> list[tuple]:
        """Split runs of windows with shared seeds into blocks. Each such window is in one block."""
        words = text.split()
        word_hashes = _hash_words(words)
        window_hashes = self._sequences(word_hashes, self.window)
        seeds = self._window_seeds(word_hashes)[0]
        sorted_shared = np.sort(shared_seeds)
        blocks = []
        for run_start, run_end in _find_true_runs(
            sorted_shared.take(sorted_shared.searchsorted(seeds), mode="clip") == seeds
        ):
            for start in range(run_start, run_end, self.block_windows):
                stop = min(start + self.block_windows, run_end)
                content = b" ".join(words[start : stop + self.window - 1])
                blocks.append((start, content, window_hashes[start:stop]))
        return blocks

    def factors(
        self, block: bytes, reference: bytes, is_self_reference: bool
    ) -> list[tuple]:
        """Return (start, length, source start) for each factor at least one window long.

        A factor is extended until the words differ. Windows that straddle its end may still match
        elsewhere, so parsing resumes at the first such window rather than after the factor.
        """
        words = block.split()
        source_words = reference.split()
        if block == reference and not is_self_reference:
            return [(0, len(words), 0)]
        factors, next_start = [], 0
        for start, source_start in self._matches(words, source_words):
            if start < next_start or (is_self_reference and source_start >= start):
                continue
            length = 0
            max_length = min(len(words) - start, len(source_words) - source_start)
            while (
                length < max_length
                and words[start + length] == source_words[source_start + length]
            ):
                length += 1
            if length >= self.window:
                factors.append((start, length, source_start))
                next_start = start + length - self.window + 1
        return factors

    def _matches(
        self, words: list[bytes], source_words: list[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Return (position, first source position) for each window whose hash is in the source."""
        window_hashes = self._sequences(_hash_words(words), self.window)
        source_hashes = self._sequences(_hash_words(source_words), self.window)
        unique_hashes, first_positions = np.unique(source_hashes, return_index=True)
        indices = unique_hashes.searchsorted(window_hashes).clip(
            max=len(unique_hashes) - 1
        )
        match_positions = np.flatnonzero(unique_hashes[indices] == window_hashes)
        return zip(
            match_positions.tolist(), first_positions[indices[match_positions]].tolist()
        )


def _find_shared_seeds(texts: DataFrame, config: FactorizationConfig) -> DataFrame:
    """Return the documents with `seeds` that repeat in the corpus, and each one's `rank` among them."""
    seeds_udf = make_row_udf(texts.sparkSession, config.seeds, "array<long>")
    doc_seeds = texts.select(*IDENTITY_COLUMNS, seeds_udf("text").alias("keys"))
    # Materialize before use so that a task retry cannot assign a document a different id.
    doc_seeds = materialize_and_clean_shuffles(
        doc_seeds.withColumn("holder", monotonically_increasing_id())
    )
    shared_seeds = materialize_and_clean_shuffles(
        find_duplicate_keys(doc_seeds)
        .select("key", explode(array("holder", "earlier")).alias("holder"))
        .groupBy("holder")
        .agg(collect_set("key").alias("seeds"))
        .join(doc_seeds, "holder")
        .select(*IDENTITY_COLUMNS, "seeds")
        .dropDuplicates(IDENTITY_COLUMNS)
    )
    return number_in_order(shared_seeds, "rank", [document_sort_key()]).rows


def _build_reference_blocks(docs: DataFrame, config: FactorizationConfig) -> DataFrame:
    """Split all potentially duplicated text into blocks, with `holder` ids in corpus order."""
    texts = docs.select(*identity_columns(), utf8_bytes().alias("text"))
    blocks_udf = make_row_udf(docs.sparkSession, config.blocks, _BLOCKS_SCHEMA)
    block_id = shiftleft("rank", _BLOCK_BITS) + col("place")
    return materialize_and_clean_shuffles(
        lookup_join(texts, _find_shared_seeds(texts, config), IDENTITY_COLUMNS, "inner")
        .select(*IDENTITY_COLUMNS, "rank", blocks_udf("text", "seeds").alias("blocks"))
        .select(*IDENTITY_COLUMNS, "rank", posexplode("blocks").alias("place", "block"))
        .select(*IDENTITY_COLUMNS, block_id.alias("holder"), "block.*")
    )


def find_duplicate_spans(
    docs: DataFrame, config: FactorizationConfig = FactorizationConfig()
) -> DataFrame:
    """Return the duplicate spans, each `length` words from offset `start` in (`doc_id`, `edition`).

    Each span repeats the words at `source_start` in `source_doc_id`. Spans may overlap.
    """
    blocks = _build_reference_blocks(docs, config)
    pairs = (
        find_duplicate_keys(blocks)
        .select("holder", "earlier")
        .toDF("block", "reference")
    )
    contents = blocks.select("holder", struct(*IDENTITY_COLUMNS, "start", "words"))
    contents = contents.dropDuplicates(["holder"])
    pairs = lookup_join(
        materialize_and_clean_shuffles(pairs.distinct()),
        contents.toDF("block", "own"),
        ["block"],
        "inner",
    )
    pairs = lookup_join(
        pairs, contents.toDF("reference", "source"), ["reference"], "inner"
    )
    factors_udf = make_row_udf(docs.sparkSession, config.factors, _FACTORS_SCHEMA)
    factors = factors_udf("own.words", "source.words", col("block") == col("reference"))
    return (
        pairs.select("own", "source", factors.alias("factors"))
        .select("own", "source", inline("factors"))
        .select(
            "own.doc_id",
            "own.edition",
            (col("own.start") + col("at")).alias("start"),
            "length",
            col("source.doc_id").alias("source_doc_id"),
            (col("source.start") + col("source_at")).alias("source_start"),
        )
    )


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[bytes | None, int, int]:
    """Return the remaining text (None if unchanged), original word count and removed word count."""
    if not spans:
        return None, len(text.split()), 0
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    word_starts = np.flatnonzero(np.diff(in_word, prepend=False) & in_word)
    is_removed = np.zeros(len(word_starts), bool)
    for span in spans:
        is_removed[span["start"] : span["start"] + span["length"]] = True
    bounds = np.concatenate([[0], word_starts[1:], [len(text)]])
    remaining_text = b"".join(
        text[bounds[start] : bounds[end]] for start, end in _find_true_runs(~is_removed)
    )
    return (
        remaining_text.rstrip() if is_removed[-1] else remaining_text,
        len(word_starts),
        int(is_removed.sum()),
    )


def remove_duplicate_spans(
    docs: DataFrame, config: FactorizationConfig = FactorizationConfig()
) -> DataFrame:
    """Remove duplicate spans from `text` and add `n_words` and `n_removed` columns.

    Windows are matched against the input, not the partially deduplicated text. Each removed word's
    trailing whitespace is removed with it; other formatting is preserved. Every row is kept, even
    if all its words are removed, and null, empty and short texts are unchanged. Rows with the same
    id and text count as one document and get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last. Empty input produces empty output.
    """
    spans = materialize_and_clean_shuffles(
        find_duplicate_spans(docs, config)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_set(struct("start", "length")).alias("spans"))
    )
    remove_spans_udf = make_row_udf(
        docs.sparkSession,
        _remove_spans,
        "struct<kept:binary, n_words:long, n_removed:long>",
    )
    docs_with_spans = lookup_join(
        wrap_rows(docs, *identity_columns()), spans, IDENTITY_COLUMNS
    )
    return unwrap_rows(
        docs_with_spans.select(
            "row", remove_spans_udf(utf8_bytes("row.text"), "spans").alias("cut")
        ),
        text=coalesce(col("cut.kept").cast("string"), "row.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
    )
