"""Encode and decode compressed WARC files (ISO 28500), with one gzip member per record."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

from sirenlog.errors import SirenlogError

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 16 << 10
_MEMBER_START_PATTERN = re.compile(rb"\x1f(?:\x8b|\Z)")
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(SirenlogError):
    """Raised when a record can't be decompressed, has invalid framing, or fails a digest check."""


def compute_labelled_digest(content: bytes) -> str:
    """Return the SHA-1 of `content` as a WARC digest field value (`sha1:<base32>`)."""
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def compress_gzip_member(content: bytes) -> bytes:
    """Compress `content` into a single gzip member."""
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null `fields` and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield the offset and content of each gzip member, holding one member in memory at a time.

    A corrupt or truncated region yields None as content. Reading resumes at the next valid member.
    """
    pending, offset, in_corrupt_region = b"", 0, False
    while pending := pending or stream.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        input_chunks = [pending]
        output_chunks = []
        with suppress(zlib.error):
            while input_chunks[-1]:
                output_chunks.append(decompressor.decompress(input_chunks[-1]))
                if decompressor.eof:
                    break
                input_chunks.append(stream.read(_CHUNK_BYTES))
        if decompressor.eof:
            yield offset, b"".join(output_chunks)
            pending = decompressor.unused_data
        else:
            if not in_corrupt_region:
                yield offset, None
            next_header = _MEMBER_START_PATTERN.search(b"".join(input_chunks), 1)
            pending = next_header.string[next_header.start() :] if next_header else b""
        in_corrupt_region = not decompressor.eof
        offset += sum(map(len, input_chunks)) - len(pending)


def _verify_digest(content: bytes, fields: Mapping[str, str], field_name: str) -> None:
    algorithm, _, expected = (
        fields.get(field_name, "").lower().replace("-", "").partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            actual.hex(),
            b32encode(actual).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError(f"wrong {field_name}")


def decode_record(member: bytes | None) -> tuple[dict[str, str], bytes | None]:
    """Parse a record into its fields, keyed by lowercase name, and payload (None for a revisit).

    The block is delimited only by its Content-Length, so it may contain arbitrary bytes. Digests
    that use a supported algorithm are verified, in either base32 or hex encoding.
    """
    if member is None:
        raise CorruptRecordError("damaged gzip member")
    header, _, body = member.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    split_lines = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in split_lines}
    length = fields.get("content-length", "")
    if not (version.startswith("WARC/") and re.fullmatch("[0-9]{1,18}", length)):
        raise CorruptRecordError("no WARC header")
    payload = block = body[: int(length)]
    if body[int(length) :] != _BLANK_LINE:
        raise CorruptRecordError("wrong content-length")
    _verify_digest(block, fields, "warc-block-digest")
    if fields.get("warc-type") == "revisit":
        return fields, None
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    _verify_digest(payload, fields, "warc-payload-digest")
    return fields, payload
