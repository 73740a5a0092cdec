"""Tokenize documents into chunks of token ids using the `tokenizers` library."""

import os
import re
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from sirenlog.errors import InvalidParameter
from sirenlog.llm.documents import utf8_bytes
from sirenlog.llm.tasks import map_partitions_in_arrow
from sirenlog.parameters import require_positive

_TOKEN_ID_STRUCT = struct.Struct("<I")
_ENCODE_BATCH_SIZE = 256
# Limits on each Python worker's word cache. Exceeding either one triggers eviction.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_BYTES = 16 << 20

# Latin-1 letters, whose case and category are stable across Unicode versions, followed by
# punctuation that can't be part of a contraction or a special token.
_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:;?]*$"
_PLAIN_STEM_PATTERN = re.compile("[a-zß-öø-ÿ]+")
_LETTERS = "".join(filter(re.compile(_PLAIN_WORD_PATTERN).match, map(chr, range(256))))
_TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;?'

# If word-by-word and full-text encoding agree on this text, they are assumed to agree on any text.
_PROBE_TEXT = " It's  12,\tOR\n\nso.\r\n\x0b\x0cÉté!? (Straße) a-b ".encode()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidParameter(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _pack_ids(ids: list[int]) -> bytes:
    return b"".join(map(_TOKEN_ID_STRUCT.pack, ids))


class TokenEncoder:
    """Encode texts as packed token ids.

    If the tokenizer ignores case and whitespace and splits off trailing punctuation, each distinct
    word is encoded once and cached. Otherwise, texts are encoded in full.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, and Spark already runs tasks in parallel.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each plain letter to its pre-tokenized form."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            {ord(c): pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS}
            if pre_tokenizer
            else {}
        )

    @cached_property
    def _goes_by_words(self) -> bool:
        return self._by_words(pa.array([_PROBE_TEXT])) == list(self._ask([_PROBE_TEXT]))

    def _ask(self, texts: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _ENCODE_BATCH_SIZE]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield _pack_ids(encoding.ids)

    def _recall(self, words: list[bytes]) -> list[bytes]:
        if (
            len(self._known) > _MAX_CACHED_WORDS
            or self._known_bytes > _MAX_CACHED_BYTES
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = sum(map(len, self._known))
        word_ids = list(map(self._known.get, words))
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        fallback_indices = []
        cache_misses = [i for i, ids in enumerate(word_ids) if ids is None]
        for i in cache_misses:
            if _PLAIN_STEM_PATTERN.fullmatch(stem := words[i].decode(errors="replace")):
                word_ids[i] = _pack_ids(
                    [token.id for token in tokenize(stem.translate(char_map))]
                )
            else:
                fallback_indices.append(i)
        for i, ids in zip(
            fallback_indices, self._ask([words[i] for i in fallback_indices])
        ):
            word_ids[i] = ids
        new_entries = {words[i]: word_ids[i] for i in cache_misses}
        self._known.update(new_entries)
        self._known_bytes += sum(map(len, new_entries))
        return word_ids

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        words = word_lists.values.dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        plain_words = pc.if_else(is_plain, words.dictionary, None)
        stems = pc.coalesce(
            pc.utf8_lower(pc.ascii_rtrim(plain_words, _TRAILING_PUNCTUATION)),
            words.dictionary,
        )
        punctuation = pc.utf8_ltrim(plain_words, _LETTERS).fill_null("")
        parts = (
            pa.concat_arrays([stems, punctuation]).view(pa.binary()).dictionary_encode()
        )
        distinct_parts = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._recall(distinct_parts), pa.binary()).take(parts.indices)
        ids = pc.binary_join_element_wise(ids[: len(stems)], ids[len(stems) :], b"")
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text, without adding special tokens."""
        return (
            self._by_words(texts)
            if self._goes_by_words
            else list(self._ask(texts.to_pylist()))
        )


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, longest: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into chunks of at most `longest` tokens.

    Returns one row per chunk: `doc_id`, `piece` (zero-based chunk index), `start` (token offset in
    the document), `length`, and `ids` (packed little-endian uint32). A null or empty text yields
    only `eos_id`. Rows are chunked independently, even if their id is null or duplicated. Other
    columns are ignored.
    """
    require_positive(longest=longest)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(TokenEncoder(tokenizer_json))
    packed_eos = _TOKEN_ID_STRUCT.pack(eos_id)
    id_size = _TOKEN_ID_STRUCT.size

    def tokenize_partition(batches):
        for batch in batches:
            chunks = []
            encoded = encoder.value.encode(batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids += packed_eos
                for chunk_index, start in enumerate(
                    range(0, len(ids) // id_size, longest)
                ):
                    chunk = ids[start * id_size : (start + longest) * id_size]
                    chunks.append(
                        (doc_id, chunk_index, start, len(chunk) // id_size, chunk)
                    )
            yield list(zip(*chunks))

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), utf8_bytes().alias("text")
    )
    return map_partitions_in_arrow(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
