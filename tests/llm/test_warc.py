"""Tests for WARC archives: round trips, the on-disk format and simulated corruption."""

import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from sirenlog.llm import queries, sql
from sirenlog.llm.warc import read_archives, resolve_revisits, write_archives
from sirenlog.llm.warc_records import (
    CorruptRecordError,
    decode_record,
    encode_record,
    iter_gzip_members,
)
from tests.compare import assert_matches_sql, collect_sorted_column, collect_row_counts
from tests.llm.corpus import generate_text, table
from tests.stops import fail_first_attempt

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, **fields: str) -> bytes:
    return encode_record({"WARC-Type": "resource", **fields}, block)


def test_query_matches_reference_sql_for_duplicates_near_size_threshold(
    spark, tmp_path
):
    texts = ["é" * 500, "x" * 999, "x" * 1000, None, ""]
    rows = [(n, f"https://x.test/{n}", texts[n % 5]) for n in range(15)] + [
        (None, None, texts[0])
    ]
    table(spark, PAGE_SCHEMA, rows + rows[10:12]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    archived_df = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(archived_df, sql.ARCHIVED_PAGES, str(tmp_path))
    revisits_df = archived_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to"
    )
    assert dict(revisits_df.collect()) == {0: 10, 5: 10, None: 10, 2: 12, 7: 12}


def test_query_matches_reference_sql(spark, supplied_dir):
    archived_df = queries.archived_pages(spark, supplied_dir)
    assert_matches_sql(archived_df, sql.ARCHIVED_PAGES, supplied_dir)


def test_payloads_round_trip_and_files_are_valid_gzip(spark, tmp_path):
    warc_like_text = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0" + generate_text(
        1, 400
    )
    large_texts = [random.Random(n).randbytes(600_000).hex() for n in range(6)]
    texts = [warc_like_text, warc_like_text, None, "z" * (17 << 20), *large_texts]
    rows = [
        (n, "https://x.test/a b\r\nWARC-Type: x", text) for n, text in enumerate(texts)
    ]
    pages_df = fail_first_attempt(table(spark, PAGE_SCHEMA, rows).drop("a.b"))
    write_archives(pages_df, f"{tmp_path}/out", archive_mebibytes=1)

    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    assert len(archives) >= 3 and all(
        content.startswith(b"WARC/1.1\r\n") for content in archives
    )
    for streamed in (False, True):
        records_df = read_archives(spark, f"{tmp_path}/out", streamed=streamed)
        resolved_df = resolve_revisits(records_df, "payload").selectExpr(
            "page_id", "md5(payload)", "url"
        )
        url = "https://x.test/a%20b%0D%0AWARC-Type:%20x"
        digests = (hashlib.md5((text or "").encode()).hexdigest() for text in texts)
        assert collect_row_counts(resolved_df) == Counter(
            (n, digest, url) for n, digest in enumerate(digests)
        )


def test_finds_gzip_member_offsets_despite_corruption():
    valid_members = [
        gzip.compress(random.Random(size).randbytes(size))
        for size in (10, 50_000, 16_000)
    ]
    corrupt_member = valid_members[1][:9000] + b"damage" + valid_members[1][9006:]
    members = [
        valid_members[0],
        corrupt_member,
        valid_members[1],
        valid_members[2],
        valid_members[0][:-3],
    ]
    offsets = [sum(map(len, members[:n])) for n in range(5)]
    actual = [
        (offset, data and len(data))
        for offset, data in iter_gzip_members(io.BytesIO(b"".join(members)))
    ]
    assert actual == list(zip(offsets, [10, None, 50_000, 16_000, None]))


@pytest.mark.parametrize(
    ("member", "fault"),
    [
        (record(b"abc").replace(b"abc", b"abd"), "block-digest"),
        (record(b"abc", **{"WARC-Payload-Digest": "sha1:AAAA"}), "payload-digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 2"), "content-length"),
        (record(b"abc")[:-1], "content-length"),
        (b"<html>", "no WARC header"),
    ],
)
def test_corrupt_record_raises_descriptive_error(member, fault):
    with pytest.raises(CorruptRecordError, match=fault):
        decode_record(member)


def test_decodes_records_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest().upper()
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: SHA-256:{digest}\r\n"
    fields, payload = decode_record(
        f"{header}content-length: 3\r\n\r\nabc\r\n\r\n".encode()
    )
    assert (fields["warc-type"], payload) == ("resource", b"abc")


def test_corrupt_record_fails_job_only_in_strict_mode(spark, tmp_path):
    records = [record(b"one"), record(b"two").replace(b"two", b"owt"), record(b"three")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    with pytest.raises(Exception, match="wrong warc-block-digest at byte"):
        read_archives(spark, str(tmp_path)).collect()
    lenient_df = read_archives(spark, str(tmp_path), strict=False)
    assert collect_sorted_column(lenient_df, "payload") == [None, b"one", b"three"]
