"""Listing, JSON and CSV export helpers for any file system that Spark can access."""

from __future__ import annotations

import json
import os
import shutil
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import accumulate
from typing import Any
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from adstrata.runtime import new_scratch_path

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is not trimmed.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COPY_BUFFER_BYTES = 1 << 20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to, for libraries that treat bare paths as local."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(uri: str) -> str:
    """Convert a qualified URI's scheme to the one Arrow uses for that file system."""
    scheme, rest = uri.split(":", 1)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def arrow_reaches(uri: str) -> bool:
    """Return whether a qualified URI is accessible through Arrow, which tasks use to open files directly."""
    try:
        file_system, path = FileSystem.from_uri(to_arrow_uri(uri))
        return file_system.get_file_info(path).type != FileType.NotFound
    except (pa.ArrowException, OSError, ValueError, ImportError):
        return False


def normalize_path(uri: str) -> str:
    """Convert a URI reported by Spark to the canonical, percent-decoded form that Spark's readers accept."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def walk_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Yield the path, size and modification time of a file, or recursively of every file under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    for status in file_system.listStatus(hadoop_path):
        if status.isDirectory():
            yield from walk_files(spark, status.getPath().toString())
        else:
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder that this process wrote."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON document as a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    content = json.dumps(document, indent=2, ensure_ascii=False).encode()
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Create a new JSON file atomically by writing a temporary file and renaming it."""
    folder, name = path.rsplit("/", 1)
    write_json(spark, f"{folder}/_{name}", document)
    file_system, temp_path = _resolve_hadoop_path(spark, f"{folder}/_{name}")
    if not file_system.rename(temp_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not publish {path}")


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON document, returning ``None`` if it is missing or only partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def write_csv(frame: DataFrame, folder: str, header: bool = True) -> None:
    """Overwrite a folder with CSV part files, each with a header by default. File names preserve any sort order."""
    frame.write.mode("overwrite").options(
        **CSV_DIALECT, header=header, emptyValue=""
    ).csv(folder)


def write_csv_file(frame: DataFrame, path: str) -> None:
    """Write a DataFrame of any size to a single new CSV file with one header, without coalescing to one partition.

    Tasks write part files, whose sizes determine their offsets in the output. On a mounted file system, tasks also
    copy the parts in parallel. Other file systems allow only one writer per file, so the parts are streamed in order.
    """
    spark = frame.sparkSession
    scratch = new_scratch_path(spark, "csv-parts")
    try:
        write_csv(frame.limit(0), f"{scratch}/header")
        write_csv(frame, f"{scratch}/rows", header=False)
        parts, sizes = zip(
            *sorted(
                (name, size)
                for name, size, _ in walk_files(spark, scratch)
                if name.endswith(".csv")
            )
        )
        if all(
            qualified(spark, location).startswith("file:")
            for location in (scratch, path)
        ):
            _copy_parts_to_offsets(spark, parts, sizes, path)
        else:
            _append_parts(spark, parts, path)
    finally:
        delete_owned_path(spark, scratch)


def _copy_parts_to_offsets(
    spark: SparkSession, parts: Sequence[str], sizes: Sequence[int], path: str
) -> None:
    """Copy each part file to its offset in the output, using one task per part. Task retries are idempotent."""
    target, *sources = (
        unquote(urlsplit(qualified(spark, name)).path) for name in (path, *parts)
    )
    offsets = list(accumulate(sizes, initial=0))

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_index in batch["id"].to_pylist():
                with open(sources[part_index], "rb") as source, open(
                    target, "r+b"
                ) as output:
                    output.seek(offsets[part_index])
                    shutil.copyfileobj(source, output, _COPY_BUFFER_BYTES)
            yield batch

    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "xb") as new_file:
        new_file.truncate(offsets[-1])
    spark.range(0, len(parts), 1, len(parts)).mapInArrow(
        copy_parts, "id bigint"
    ).write.format("noop").mode("append").save()


def _append_parts(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as output:
        for part_file_system, part_path in (
            _resolve_hadoop_path(spark, name) for name in parts
        ):
            with closing(part_file_system.open(part_path)) as source:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    source, output, _COPY_BUFFER_BYTES
                )
