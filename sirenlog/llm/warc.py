"""Read and write WARC archives of web pages, storing duplicate payloads as revisit records.

Writes use Spark's file writer, so they work on any Hadoop file system and a failed or retried task
leaves no partial file. Each archive is read sequentially by a single task.
"""

import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO
from urllib.parse import quote
from uuid import UUID

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    md5,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from sirenlog.errors import raise_if_missing
from sirenlog.folders import Folder
from sirenlog.llm import warc_records
from sirenlog.llm.documents import unwrap_rows, utf8_bytes, wrap_rows
from sirenlog.llm.tasks import map_partitions_in_arrow, materialize_and_clean_shuffles
from sirenlog.llm.warc_records import CorruptRecordError
from sirenlog.operators.joins import lookup_join
from sirenlog.parameters import require_positive

RECORD_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, url string, date string, "
    "refers_to_record string, stated_digest string, page_id string, fault string, payload binary"
)

# Header fields read into columns, in RECORD_SCHEMA order. The page id is an extension field.
_READ_FIELDS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
    "warc-payload-digest",
    "warc-page-id",
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_MEBIBYTE = 1 << 20


def _batch_by_mebibyte(items: Iterable, size_fn) -> Iterator[list]:
    """Group `items` into batches of about 1 MiB, as measured by `size_fn`."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        if (batch_bytes := batch_bytes + size_fn(item)) >= _MEBIBYTE:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _encode_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{UUID(page['name'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", _URL_SAFE_CHARS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Refers-To": original_id and f"<{UUID(original_id, version=3).urn}>",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Payload-Digest": warc_records.compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER % len(payload) + (b"" if original_id else payload)
    return warc_records.compress_gzip_member(warc_records.encode_record(fields, block))


def _encode_output_lines(batches, date: str):
    """Yield chunks of concatenated gzip members, with each chunk's trailing zero byte removed.

    Spark's text writer appends a line separator to each row, so a NUL separator restores that byte.
    It is the most significant byte of the last member's uncompressed size, so a chunk ending in a
    record of 16 MiB or more is padded with an empty member.
    """
    members = (
        _encode_page(page, date) for batch in batches for page in batch.to_pylist()
    )
    for chunk in _batch_by_mebibyte(members, len):
        padding = [warc_records.compress_gzip_member(b"")] if chunk[-1][-1] else []
        yield [[b"".join(chunk + padding)[:-1]]]


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    archive_mebibytes: int = 32,
    fetched_at: datetime | None = None,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new directory at `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest page id is
    written as a response and the others as revisits of it. Rows tied for the largest id are all
    responses, and null ids sort lowest.

    Null html becomes an empty payload. URLs are percent-encoded, and null or empty ones become
    `about:blank`. Identical rows share a record id. Other columns are ignored, and empty input
    produces no records.
    """
    require_positive(archive_mebibytes=archive_mebibytes)
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = (
        pages.select(
            "page_id",
            utf8_bytes("url").alias("url"),
            utf8_bytes("html").alias("payload"),
        )
        .withColumn("content", unhex(sha2("payload", 256)))
        .withColumn("name", md5(to_json(struct("page_id", "url", "content"))))
    )
    duplicates = materialize_and_clean_shuffles(
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(struct("page_id", "name")).alias("last"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    original_id = when(
        ~col("page_id").eqNullSafe(col("last.page_id")), col("last.name")
    )
    records = lookup_join(pages, duplicates, ["content"]).select(
        "page_id", "url", "payload", "name", original_id.alias("original")
    )
    lines = map_partitions_in_arrow(
        records, partial(_encode_output_lines, date=date), "line binary"
    )
    writer = lines.select(col("line").cast("string")).write
    writer.option("maxRecordsPerFile", archive_mebibytes).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if re.fullmatch(r"part-.*\.txt", name):
            folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def _parse_records(
    archive_path: str, stream: BinaryIO, strict: bool
) -> Iterator[tuple]:
    for offset, member in warc_records.iter_gzip_members(stream):
        if member == b"":
            continue
        try:
            (fields, payload), error_message = warc_records.decode_record(member), None
        except CorruptRecordError as error:
            if strict:
                raise CorruptRecordError(
                    f"{error} at byte {offset} of {archive_path}"
                ) from None
            fields, payload, error_message = {}, None, str(error)
        yield archive_path, offset, *map(
            fields.get, _READ_FIELDS
        ), error_message, payload


def _open_input_stream(file: dict) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    filesystem, path = FileSystem.from_uri(file["path"])
    return filesystem.open_input_stream(path, compression=None, buffer_size=_MEBIBYTE)


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, streamed: bool = False
) -> DataFrame:
    """Read the `.warc.gz` files under `path` as one `RECORD_SCHEMA` row per record.

    Digests are verified. If `strict`, a corrupt record fails the job. Otherwise it becomes a row
    with the error in `fault`, and reading continues with the next record.

    By default, Spark loads each compressed file fully into memory. Set `streamed` for
    gigabyte-scale archives: tasks then hold one record at a time and read through Arrow's file
    systems, which must be able to access `path`.
    """

    def read_partition(batches):
        for batch in batches:
            for file in batch.to_pylist():
                with _open_input_stream(file) as stream:
                    records = _parse_records(file["path"], stream, strict)
                    for rows in _batch_by_mebibyte(
                        records, lambda row: 256 + len(row[-1] or b"")
                    ):
                        yield list(zip(*rows))

    reader = spark.read.format("binaryFile")
    with raise_if_missing(f"there are no archives at {path}"):
        files = reader.load(path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    records = map_partitions_in_arrow(
        files.select("path", *([] if streamed else ["content"])),
        read_partition,
        RECORD_SCHEMA,
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, and add that page's id as `refers_to`.

    Both are null if the referenced response is not in `records`.
    """
    records = materialize_and_clean_shuffles(records)
    responses = (
        records.filter(col("record_type") == "response")
        .select("record_id", struct("page_id", *columns).alias("response"))
        .dropDuplicates(["record_id"])
    )
    # Responses join on their own id to avoid skew from a null join key.
    join_key = coalesce("refers_to_record", "record_id").alias("record_id")
    is_revisit = col("row.record_type") == "revisit"
    return unwrap_rows(
        lookup_join(wrap_rows(records, join_key), responses, ["record_id"]),
        **{
            name: when(is_revisit, col("response")[name]).otherwise(col("row")[name])
            for name in columns
        },
        refers_to=when(is_revisit, col("response.page_id")),
    )
