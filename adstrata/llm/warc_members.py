"""Sequential WARC reader: one record per gzip member, framed by Content-Length and verified by digest."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa

GZIP_FORMAT = zlib.MAX_WBITS | 16
MEMBER_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 26


class CorruptRecordError(Exception):
    """Raised when a gzip member does not contain exactly one record."""


def read_members(archive: io.BufferedReader) -> Iterator[dict[str, Any]]:
    """Yield an archive's records as `MEMBER_SCHEMA` rows, resuming at the next member after corrupt data."""
    corrupt_range = None
    while archive.peek(1):
        offset = archive.tell()
        try:
            headers, block = _read_record(archive)
        except (CorruptRecordError, zlib.error) as error:
            corrupt_range = corrupt_range or {"offset": offset, "problem": str(error)}
            _seek_member(archive, offset + 1)
            continue
        if corrupt_range:
            yield {**corrupt_range, "length": offset - corrupt_range["offset"]}
            corrupt_range = None
        yield {
            "offset": offset,
            "length": archive.tell() - offset,
            "headers": headers,
            **_verify_record(headers, block),
        }
    if corrupt_range:
        yield {**corrupt_range, "length": archive.tell() - corrupt_range["offset"]}


def _decompress_member(archive: io.BufferedReader) -> Iterator[bytes]:
    """Decompress the next gzip member in bounded chunks, leaving the stream at the end of the member."""
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or archive.read(_READ_BYTES)
        chunk = decompressor.decompress(compressed, _INFLATE_BYTES)
        if not (compressed or chunk or decompressor.eof):
            raise CorruptRecordError("archive ends inside a record")
        yield chunk
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _read_record(archive: io.BufferedReader) -> tuple[dict[str, str], bytes]:
    """Read the next record's headers and block. Decompression is bounded by the declared Content-Length."""
    chunks = _decompress_member(archive)
    content = bytearray()
    search_start = 0
    while (header_end := content.find(_BLANK_LINE, search_start)) < 0:
        if len(content) > _MAX_HEADER_BYTES or (chunk := next(chunks, None)) is None:
            raise CorruptRecordError("record has no header")
        search_start = max(len(content) - len(_BLANK_LINE), 0)
        content += chunk
    headers = _parse_headers(content[:header_end].decode(errors="replace"))
    start = header_end + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    while (
        len(content) <= end + len(_BLANK_LINE)
        and (chunk := next(chunks, None)) is not None
    ):
        content += chunk
    if content[end:] != _BLANK_LINE:
        raise CorruptRecordError("record does not end where its Content-Length says")
    return headers, bytes(memoryview(content)[start:end])


def _parse_headers(text: str) -> dict[str, str]:
    version, *lines = _FOLDED_LINE.sub(" ", text).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise CorruptRecordError("record has no version or no Content-Length")
    return headers


def _seek_member(archive: io.BufferedReader, position: int) -> None:
    """Seek to the first gzip magic number at or after ``position``, or to the end of the file."""
    archive.seek(position)
    while len(window := archive.read(_READ_BYTES)) >= len(_GZIP_MAGIC):
        if (magic_offset := window.find(_GZIP_MAGIC)) >= 0:
            archive.seek(magic_offset - len(window), io.SEEK_CUR)
            return
        archive.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)


def _verify_record(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    digest = hashlib.sha256(payload).hexdigest()
    # A revisit carries the payload digest of the record it refers to, so it cannot be checked here.
    expected_digest = (
        None
        if headers.get("warc-type") == "revisit"
        else headers.get("warc-payload-digest")
    )
    problem = None
    if not _matches_digest(block, headers.get("warc-block-digest")):
        problem = "block digest does not match"
    elif expected_digest != f"sha256:{digest}" and not _matches_digest(
        payload, expected_digest
    ):
        problem = "payload digest does not match"
    return {"payload": payload, "payload_digest": digest, "problem": problem}


def _matches_digest(content: bytes, expected_digest: str | None) -> bool:
    """Check a hex or base32 ``algorithm:value`` digest. A missing digest passes, and an unknown algorithm fails."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
