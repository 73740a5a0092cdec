"""Byte-level BPE encoding and decoding, with merges applied by Spark's higher-order functions.

Each task encodes its texts in three steps, without a shuffle:

1. Split the texts into words and assign each distinct word a slot (a task-local index).
2. Apply the ranked merges once to the bytes of each distinct word with `aggregate`, looking up
   ranks in a literal map.
3. Gather the words' token ids by slot and concatenate them for each text.

Steps 1 and 3 only rearrange arrays, in Arrow. As joins they would shuffle every word of the corpus
twice. Decoding looks up the ids in a literal array and concatenates the tokens.
"""

import heapq
import json
from base64 import b64decode, b64encode
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    instr,
    length,
    lit,
    overlay,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sirenlog.errors import InvalidParameter
from sirenlog.llm.documents import utf8_bytes
from sirenlog.llm.tasks import coalesce_small_partitions, map_partitions_in_arrow

# The pre-tokenisation pattern used by the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that can't start whitespace in UTF-8. Under SPLIT_PATTERN, a space before one starts a word.
_IS_WORD_START_BYTE = np.array(
    [b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)

# The fold stores tokens as a string, which Spark edits several times faster than an array. A single
# byte uses its value as the code point, and a merged token uses its rank plus _MERGED.
_MERGED = 0x10000
_EDGE = "\uffff"
_NO_MERGE = "\U0010ffff"
# Spark map lookups are linear scans, so the ranks are hash-bucketed into this many maps.
_RANK_MAPS, _SPARK_HASH_SEED = 1 << 14, 42
# The fold copies its state on every merge, so its running time is quadratic in the word length.
_MAX_FOLD_WORD_LENGTH = 256


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ranks, which are also the ids, and the pre-tokenisation pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise InvalidParameter(
                "a byte-level vocabulary needs a token for every byte"
            )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def cut(self, word: bytes) -> list[bytes]:
        """Split a word into BPE tokens in O(n log n), skipping any merge into the whole word."""
        ends = list(range(1, len(word) + 1))
        starts = list(range(-1, len(word)))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < len(word):
                end = ends[ends[start]]
                if (pair := word[start:end]) in self.ranks and len(pair) < len(word):
                    heapq.heappush(heap, (self.ranks[pair], start, ends[start], end))

        for start in range(len(word)):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if (ends[start], ends[middle]) == (middle, end):
                ends[start], ends[middle], starts[end] = end, 0, start
                push_candidate(starts[start])
                push_candidate(start)
        return [word[start:end] for start, end in enumerate(ends) if end]

    def sign(self, token: bytes) -> str:
        """Return the character that represents `token` in the fold."""
        return chr(token[0] if len(token) == 1 else _MERGED + self.ranks[token])


def _literal(value: object, data_type: str) -> Column:
    """Send a large constant to the JVM in one call. Catalyst constant-folds it into a literal."""
    return from_json(
        lit(json.dumps(value, separators=(",", ":"), ensure_ascii=False)), data_type
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, with `value` appearing once in the plan and evaluated only once."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _apply_merges(word: Column, lookup_merge: Callable[[Column], Column]) -> Column:
    """Merge a word of single bytes into tokens. `lookup_merge` maps a pair to its token, or null.

    The state holds `tokens`, padded with a sentinel at each end, and `merges`, the result of
    merging each token with the next. Each step applies the leftmost lowest-ranked merge and
    recomputes the two adjacent candidates.
    """

    def lookup_merge_at(tokens: Column, pos: Column) -> Column:
        return coalesce(_let(substr(tokens, pos, lit(2)), lookup_merge), lit(_NO_MERGE))

    def build_state(tokens: Column, merges_fn: Callable[[Column], Column]) -> Column:
        return _let(
            tokens, lambda t: struct(t.alias("tokens"), merges_fn(t).alias("merges"))
        )

    def compute_initial_merges(tokens: Column) -> Column:
        candidates = transform(positions, lambda pos: lookup_merge_at(tokens, pos))
        return concat(lit(_NO_MERGE), array_join(candidates, ""), lit(_NO_MERGE))

    def apply_merge(state: Column, merged: Column, pos: Column) -> Column:
        def update_merges(tokens: Column) -> Column:
            adjacent = concat(
                lookup_merge_at(tokens, pos - 1), lookup_merge_at(tokens, pos)
            )
            return overlay(state["merges"], adjacent, pos - 1, 3)

        return build_state(overlay(state["tokens"], merged, pos, 2), update_merges)

    def step(state: Column, _: Column) -> Column:
        def apply_best_merge(best: Column) -> Column:
            next_state = _let(
                instr(state["merges"], best), lambda pos: apply_merge(state, best, pos)
            )
            return when(best == _NO_MERGE, state).otherwise(next_state)

        return _let(array_min(split(state["merges"], "")), apply_best_merge)

    positions = sequence(lit(2), greatest(length(word), lit(2)))
    initial_state = build_state(
        concat(lit(_EDGE), word, lit(_EDGE)), compute_initial_merges
    )
    return aggregate(
        positions, initial_state, step, lambda acc: btrim(acc["tokens"], lit(_EDGE))
    )


def encode_words(words: Column, vocabulary: Vocabulary) -> Column:
    """Encode an array of non-empty binary words into one array of token ids per word."""
    # A token is built by the same merges inside a word as in isolation, so it has at most one merge
    # pair. A token that is unreachable by merging still encodes a word that matches it exactly.
    buckets = [{} for _ in range(_RANK_MAPS)]
    unreachable = {}
    to_char = vocabulary.sign
    for token in vocabulary.ranks:
        parts = "".join(map(to_char, vocabulary.cut(token)))
        if len(parts) == 2:
            bucket_id = xxh64_intdigest(parts.encode(), _SPARK_HASH_SEED) % _RANK_MAPS
            buckets[bucket_id][parts] = to_char(token)
        elif len(parts) > 2:
            unreachable[token.decode("latin-1")] = to_char(token)
    byte_ids = _literal(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], "array<int>"
    )

    def to_token_id(token: Column) -> Column:
        return _let(
            F.ascii(token), lambda code: coalesce(get(byte_ids, code), code - _MERGED)
        )

    def encode_all(rank_maps: Column) -> Column:
        def lookup_merge(pair: Column) -> Column:
            return rank_maps[xxhash64(pair).bitwiseAND(_RANK_MAPS - 1)][pair]

        def encode_word(chars: Column) -> Column:
            exact_match = _literal(unreachable, "map<string,string>")[chars]
            return transform(
                split(coalesce(exact_match, _apply_merges(chars, lookup_merge)), ""),
                to_token_id,
            )

        return transform(
            words, lambda word: _let(F.decode(word, "ISO-8859-1"), encode_word)
        )

    return _let(_literal(buckets, "array<map<string,string>>"), encode_all)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null stays null, and unknown ids become U+FFFD."""
    tokens_by_rank = {
        rank: b64encode(token).decode() for token, rank in vocabulary.ranks.items()
    }
    token_lookup = _literal(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        "array<binary>",
    )
    # Cast to string: Spark does not validate the bytes, and joining strings takes linear time.
    tokens = transform(ids, lambda rank: get(token_lookup.cast("array<string>"), rank))
    return array_join(tokens, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


class _WordSlotCache(dict):
    """Cache of packed slot indices by word. `fresh` collects the bytes of newly assigned slots."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words_of = regex.compile(vocabulary.pattern).findall
        self.fresh, self.filled, self.size = [], 0, 0

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > _MAX_FOLD_WORD_LENGTH and word not in self.vocabulary.ranks:
            tokens = self.vocabulary.cut(word)
            slot_by_token = {
                token: self._fill(token) for token in dict.fromkeys(tokens)
            }
            self[word] = b"".join(map(slot_by_token.get, tokens))
        else:
            self[word] = self._fill(word)
        self.size += len(word)
        return self[word]

    def _fill(self, word: bytes) -> bytes:
        self.fresh.append(word)
        self.filled += 1
        return (self.filled - 1).to_bytes(4, "little")

    def _split(self, segment: bytes) -> bytes:
        return b"".join(
            [self[w.encode()] for w in self.words_of(segment.decode(errors="replace"))]
        )

    def of_texts(self, texts: list[bytes]) -> pa.Array:
        """Return the packed slot indices of each text.

        With the default pattern, the regex runs only on distinct space-delimited segments that are
        not already cached as words.
        """
        text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        if is_default_pattern := self.vocabulary.pattern == SPLIT_PATTERN:
            is_boundary[:-2] = (text_bytes[:-1] == 0x20) & _IS_WORD_START_BYTE[
                text_bytes[1:]
            ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text_bytes)]
        segments = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        slots = [
            (is_default_pattern and self.get(segment)) or self._split(segment)
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        ordered_slots = pa.array(slots, pa.binary()).take(segments.indices)
        list_offsets = offsets.searchsorted(text_offsets).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(list_offsets, ordered_slots), b""
        )


def _to_single_row(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _assemble_token_ids(batches):
    """Assemble each text's token ids by looking up its `slots` in the words encoded so far."""
    ids_by_slot = None
    for doc_ids, slots, new_ids, num_prior_slots in chain.from_iterable(
        zip(*b.columns) for b in batches
    ):
        ids_by_slot = (
            pa.concat_arrays([ids_by_slot, new_ids.values])
            if num_prior_slots.as_py()
            else new_ids.values
        )
        packed_slots = slots.as_py()
        word_token_ids = ids_by_slot.take(np.frombuffer(b"".join(packed_slots), "<u4"))
        offsets = word_token_ids.offsets.take(
            np.cumsum([0, *map(len, packed_slots)]) // 4
        )
        yield doc_ids.values, pa.ListArray.from_arrays(offsets, word_token_ids.values)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_cache_bytes: int = 14 << 20
) -> DataFrame:
    """Tokenise `docs`, returning the `doc_id` and the full text's token `ids` for each input row.

    Each match of the split pattern is encoded independently, and there are no special tokens. Words
    of hundreds of bytes are split at token boundaries before the fold. Null and empty texts produce
    no tokens, and invalid UTF-8 is treated as U+FFFD. Null and duplicate document ids pass through,
    and other columns are ignored. A task resets its word cache once it exceeds `max_cache_bytes`,
    which bounds memory use without affecting the result.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pretokenise(batches):
        cache = _WordSlotCache(broadcast_vocabulary.value)
        for batch in batches:
            if cache.size > max_cache_bytes:
                cache = _WordSlotCache(broadcast_vocabulary.value)
            num_prior_slots, cache.fresh = cache.filled, []
            packed_slots = cache.of_texts(batch["text"].to_pylist())
            columns = batch["doc_id"], packed_slots, pa.array(cache.fresh, pa.binary())
            yield *map(_to_single_row, columns), [num_prior_slots]

    texts_df = coalesce_small_partitions(docs).select(
        col("doc_id").cast("long"), utf8_bytes().alias("text")
    )
    schema = "doc_ids array<long>, slots array<binary>, fresh array<binary>, filled int"
    words_df = map_partitions_in_arrow(texts_df, pretokenise, schema)
    encoded_df = words_df.withColumn("fresh", encode_words(col("fresh"), vocabulary))
    return map_partitions_in_arrow(
        encoded_df, _assemble_token_ids, "doc_id long, ids array<int>"
    )
