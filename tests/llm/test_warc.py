"""Test lossless WARC round trips and the handling of synthetic, deliberately corrupted archives."""

import base64
import gzip
import hashlib
from types import SimpleNamespace

import duckdb
import pytest
from pyarrow.fs import LocalFileSystem

from adstrata.llm import warc
from adstrata.llm.queries_sql import ARCHIVED_PAGES
from adstrata.llm.warc import read_archives, resolve_revisits, write_archives
from adstrata.sources import files


def make_gzip_member(
    payload, length=None, digest_field="WARC-Payload-Digest", digest_input=None
):
    digest = base64.b32encode(hashlib.sha1(digest_input or payload).digest()).decode()
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n  lines\r\n{digest_field}: sha1:{digest}\r\n"
    header += f"Content-Length: {len(payload) if length is None else length}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n")


def test_write_archives_resolves_uri_schemes_to_arrow_filesystems(
    spark, tmp_path, monkeypatch
):
    pages = spark.createDataFrame(
        [(1, "u", "<p>")], "page_id bigint, url string, html string"
    )
    opened_uris = []
    monkeypatch.setattr(files, "qualified", lambda _, path: f"unknown://host{path}")
    with pytest.raises(ValueError, match="that Arrow can open"):
        write_archives(pages, str(tmp_path))

    def fake_from_uri(uri):
        opened_uris.append(uri)
        return LocalFileSystem(), uri.removeprefix("s3://bucket")

    monkeypatch.setattr(files, "qualified", lambda _, path: f"s3a://bucket{path}")
    monkeypatch.setattr(
        "adstrata.llm.warc.FileSystem", SimpleNamespace(from_uri=fake_from_uri)
    )
    assert (
        write_archives(pages, str(tmp_path)).count()
        == len(list(tmp_path.glob("*.warc.gz")))
        == 1
    )
    assert opened_uris == [f"s3://bucket{tmp_path}"]
