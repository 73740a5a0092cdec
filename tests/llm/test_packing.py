"""Tests for document chunking and sequence packing, using the tokenizer as the reference."""

import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from sirenlog.errors import InvalidParameter
from sirenlog.llm import queries
from sirenlog.llm.packing import FIT_RULES, Packer, assemble_sequences, pack
from sirenlog.llm.tokens import tokenize_into_chunks, resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text, read_sample_rows, table
from tests.stops import fail_first_attempt

WORD_TOKENIZER_PATH = resolve_tokenizer_path(queries.WORD_TOKENIZER)


def expected_pieces(path, rows, max_length):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(ids), max_length)):
            chunk = np.array(ids[start : start + max_length], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def lengths_by_sequence(placements):
    """Return the chunk lengths in each sequence, asserting that the chunks are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


@pytest.mark.parametrize("rule", FIT_RULES)
def test_packer_reaches_but_never_exceeds_capacity_limits(rule):
    packer = Packer(100, documents=4, attention=4000, weights=(1, 1, 1), rule=rule)
    lengths = np.random.default_rng(0).integers(1, packer.longest_piece + 1, 3000)
    sequences = lengths_by_sequence(zip(*packer.place(lengths), lengths))
    loads = [(sum(sizes), len(sizes), np.square(sizes).sum()) for sizes in sequences]
    max_tokens, max_documents, max_attention = np.max(loads, axis=0)
    assert (max_tokens, max_documents) == (100, 4) and 3900 < max_attention <= 4000


def test_weights_determine_best_fit_sequence():
    lengths = np.array([75, 40, 40, 5])
    assert Packer(100, weights=(1, 0, 0)).place(lengths)[0].tolist() == [0, 1, 1, 1]
    assert Packer(100, weights=(0, 0, 1)).place(lengths)[0].tolist() == [0, 1, 1, 0]


def test_rejects_invalid_settings_and_oversized_chunks():
    for invalid_kwargs in (
        {"tokens": 0},
        {"documents": 0},
        {"rule": "first"},
        {"tokens": 8},
    ):
        with pytest.raises(InvalidParameter):
            Packer(**invalid_kwargs).place(np.array([9]))


def test_query_packs_all_chunks_with_minimal_padding(spark, supplied_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(supplied_dir, "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(WORD_TOKENIZER_PATH, rows, 2048)
    ]
    packed = queries.packed_pieces(spark, supplied_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)
    sizes = list(
        map(sum, lengths_by_sequence((*row[5:], row.length) for row in packed))
    )
    assert max(sizes) <= 2048 and len(sizes) <= 1.005 * ceil(sum(sizes) / 2048)


@pytest.mark.parametrize(
    "path", [WORD_TOKENIZER_PATH, resolve_tokenizer_path("byte_bpe_50k.json")]
)
def test_chunking_matches_tokenizer_on_edge_cases(spark, path):
    texts = [
        None,
        "",
        " \n",
        "It's  ΟΔΟΣ e\u0301 \u0301\xa0🔥\x1f<|endoftext|>",
        generate_text(1, 30_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
        (10, "a " * 63),
    ]
    chunks = tokenize_into_chunks(documents(spark, rows), path, longest=64).collect()
    assert sorted(map(tuple, chunks), key=str) == sorted(
        expected_pieces(path, rows, 64), key=str
    )


def test_sequences_preserve_token_ids_across_shards_and_task_retries(spark):
    rows = [(n, generate_text(n, n)) for n in range(40)]
    chunks_df = fail_first_attempt(
        tokenize_into_chunks(documents(spark, rows), WORD_TOKENIZER_PATH, longest=32)
    )
    actual = []
    for _, ids, doc_ids, lengths in assemble_sequences(
        pack(chunks_df, Packer(32), shard_pieces=25)
    ).collect():
        chunks = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
        actual += zip(doc_ids, (chunk.tobytes() for chunk in chunks))
        assert len(ids) <= 4 * 32
    assert sorted(actual) == sorted(
        (p[0], p[4]) for p in expected_pieces(WORD_TOKENIZER_PATH, rows, 32)
    )


def test_packing_preserves_duplicate_rows_and_extra_columns(spark):
    chunks_df = table(spark, "length long", [(5,), (5,), (None,)]).withColumn(
        "offset", lit("old")
    )
    packed_df = pack(chunks_df, Packer(10))
    assert packed_df.columns == [*chunks_df.columns, "sequence_id"]
    assert sorted((row.offset, row.number) for row in packed_df.collect()) == [
        (0, "own"),
        (5, "own"),
        (10, "own"),
    ]
