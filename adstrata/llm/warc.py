"""Web archives (WARC 1.1) with one gzip member per record: a deduplicating writer and a verifying reader.

Archives are not splittable, so the unit of work is the file. Tasks stream their files through Arrow file systems
and hold one batch of records in memory at a time; a very large page needs a few times its size in memory. A
directory that Arrow cannot open is rejected before any task starts.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from adstrata.llm.batches import BATCH_BYTES, limit_arrow_batch_size, counts_to_offsets
from adstrata.llm.frames import left_join_results, text_or_empty
from adstrata.llm.warc_members import GZIP_FORMAT, MEMBER_SCHEMA, read_members
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.sources import files

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
INDEX_FOLDER = "_index"

_FILE_BUFFER_BYTES = 1 << 20
_HEADER_BYTES = 1 << 10


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to a new directory, and return the record index.

    The payload is the UTF-8 encoded html, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a ``response``, and the others are
    ``revisit`` records that refer to it and omit the payload. Rows that tie for the smallest id are all responses
    and share a record id; null ids sort last. Whitespace and control characters in a url become ``%20``, and a null
    url becomes ``about:blank``.

    Each task writes one archive to a temporary file and renames it on completion, so task retries do not duplicate
    records. The index (page_id, archive, offset, length) is stored under ``_index`` once all archives are written.
    """
    spark = pages.sparkSession
    if files.list_child_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    limit_arrow_batch_size(pages)
    output_uri = _resolve_arrow_uri(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payloads = pages.select(
        col("page_id").cast("bigint"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    by_digest = payloads.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    records = _build_warc_records(
        left_join_results(
            payloads,
            prepare_unsized_lookup(originals.drop("pages")),
            digest=col("digest"),
        ),
        warc_date,
    )

    schema = "page_id bigint, archive string, offset bigint, length bigint"
    index_path = f"{output_dir}/{INDEX_FOLDER}/records.parquet"
    records.mapInArrow(
        lambda batches: _write_archive(batches, output_uri, compression_level), schema
    ).write.parquet(index_path)
    return spark.read.schema(schema).parquet(index_path)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``*.warc.gz`` files under a directory, returning one row per record.

    Columns: ``archive``, the member's ``offset`` and ``length``, ``headers`` keyed by lowercase name, ``record_id``,
    ``record_type``, ``url``, ``page_id``, ``refers_to`` (the referenced record id), ``payload``, ``payload_bytes``,
    ``payload_digest`` (SHA-256), and ``problem``. A revisit's own payload is empty; see `resolve_revisits`.
    Corrupt data never fails the job: a digest mismatch or an unparseable byte range produces one row with the
    error in ``problem``.
    """
    _resolve_arrow_uri(spark, input_dir)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    archive_paths = reader.load(input_dir).select("_metadata.file_path")
    headers = col("headers")
    return archive_paths.mapInArrow(
        _read_files, from_arrow_schema(MEMBER_SCHEMA)
    ).withColumns(
        {
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "page_id": headers["warc-page-id"].try_cast("bigint"),
            "refers_to": headers["warc-refers-to"],
            "payload_bytes": length("payload").cast("bigint"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns and ``original_page_id`` from the record it refers to.

    ``records`` is the materialized output of `read_archives`, with or without ``payload`` and ``headers``. A revisit
    whose original is missing gets nulls and a ``problem``.
    """
    payload_cols = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    referenced_ids = prepare_unsized_lookup(
        revisits.select(col("refers_to").alias("record_id")).distinct()
    )
    originals = (
        non_revisits.where("problem IS NULL")
        .join(referenced_ids, "record_id", "left_semi")
        .dropDuplicates(["record_id"])
    )
    originals = originals.selectExpr(
        "record_id AS refers_to", "page_id AS original_page_id", *payload_cols
    )
    resolved = left_join_results(
        revisits,
        originals if "payload" in payload_cols else prepare_unsized_lookup(originals),
        refers_to=col("refers_to"),
    )
    problem = coalesce(
        "problem", when(isnull("payload_digest"), "original record is missing")
    )
    return non_revisits.unionByName(
        resolved.withColumn("problem", problem), allowMissingColumns=True
    )


def _build_warc_records(pages: DataFrame, warc_date: str) -> DataFrame:
    """Build the uncompressed WARC ``record`` for each page."""

    def build_record_id(page_id_col: str) -> Column:
        id_hash = sha2(concat_ws(" ", lit(warc_date), "digest", page_id_col), 256)
        return regexp_replace(
            id_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
        )

    def build_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")

    is_revisit = isnotnull("original") & ~col("original").eqNullSafe(col("page_id"))
    http_header = build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    blocks = pages.withColumn(
        "block", when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": coalesce(
            regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), lit("about:blank")
        ),
        "WARC-Page-ID": col("page_id"),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2("block", 256)),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("block"),
    }
    return blocks.select(
        "page_id",
        concat(build_header("WARC/1.1", fields), "block", lit(b"\r\n\r\n")).alias(
            "record"
        ),
    )


def _resolve_arrow_uri(spark: SparkSession, directory: str) -> str:
    uri = files.to_arrow_uri(files.qualified(spark, directory))
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"archives need a file system that Arrow can open, which {directory} is not"
        ) from error
    return uri


def _write_archive(
    batches: Iterator[pa.RecordBatch], output_uri: str, compression_level: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_system, root = FileSystem.from_uri(output_uri)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as archive:
        for batch in chain([first_batch], batches):
            members = [
                zlib.compress(record, compression_level, GZIP_FORMAT)
                for record in batch["record"].to_pylist()
            ]
            lengths = np.array([len(member) for member in members], np.int64)
            offsets = archive.tell() + counts_to_offsets(lengths)[:-1]
            archive.write(b"".join(members))
            file_names = pa.repeat(file_name, len(members))
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "archive": file_names,
                    "offset": offsets,
                    "length": lengths,
                }
            )
    file_system.move(temp_path, f"{root}/{file_name}")


def _read_files(listing: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in listing for uri in batch["file_path"].to_pylist()):
        file_system, path = FileSystem.from_uri(
            files.to_arrow_uri(quote(uri, safe=punctuation))
        )
        with io.BufferedReader(
            file_system.open_input_file(path), _FILE_BUFFER_BYTES
        ) as archive:
            for member in read_members(archive):
                rows.append({"archive": uri, **member})
                buffered_bytes += _HEADER_BYTES + len(member.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, MEMBER_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, MEMBER_SCHEMA)
