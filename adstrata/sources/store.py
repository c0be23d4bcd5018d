"""Versioned Parquet tables that can be safely replaced, appended to and updated, even by a query that reads them."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index, xxhash64
from pyspark.sql.types import StructType

from adstrata.runtime import run_in_parallel, store_with_observed_metric
from adstrata.schema import INPUT_TABLES
from adstrata.sources import files

INITIAL_LINEAGE = "first"
# An update triggers compaction if it leaves too many retracted rows to broadcast, or too many retraction lists.
MAX_RETRACTED_ROWS = 2_000_000
MAX_RETRACTION_LISTS = 16
# Compaction rewrites a file if at least this fraction of its rows is retracted.
COMPACTION_THRESHOLD = 0.25

_VERSION_FILE_PATTERN = re.compile(r"v([0-9]{8})\.json")
_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{},])")
_FILE, _ROW = _ADDRESS = ["_stored_file", "_stored_row"]


@dataclass(frozen=True)
class _VersionManifest:
    """The folders and files that make up a table version. Paths under the store root are relative to it.

    ``retractions`` maps each retraction list (a folder of positional deletes against ``parts``) to its row count.
    ``lineage`` stays the same as long as rows are only appended. ``batches`` holds the last batch ID committed by each
    stream. ``schema`` is ``None`` for a table that this store has never written. If ``keeps_replaced`` is set, the
    retraction list that the version adds holds the full retracted rows as well as their addresses (file and row index).
    """

    parts: list[str] = field(default_factory=list)
    lineage: str = INITIAL_LINEAGE
    batches: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    retractions: dict[str, int] = field(default_factory=dict)
    is_compaction: bool = False
    keeps_replaced: bool = False

    def after(self, stream: str | None, batch: int) -> dict[str, int]:
        return self.batches | ({stream: batch} if stream else {})


class Feed(NamedTuple):
    """A streaming DataFrame. A feed resumes an earlier one with the same ``lineage``; a new lineage starts over."""

    rows: DataFrame
    lineage: str = INITIAL_LINEAGE

    def transform(self, func: Callable[..., DataFrame], *args) -> Feed:
        return self._replace(rows=func(self.rows, *args))


class VersionChanges(NamedTuple):
    """The rows that a version added and removed. Either side may be ``None``, and a row may appear in both."""

    stored: DataFrame | None
    taken_out: DataFrame | None


class TableStore:
    """Versioned tables under one root folder.

    A table's optional version 0 is ``<name>.parquet``. Every change writes new files under ``<name>/`` and then
    commits a small ``v<number>.json`` manifest that lists the table's files. An interrupted write therefore leaves the
    previous version current, and files are immutable. Only one job may write to a table at a time.

    If a writer passes ``stream`` and ``batch``, the batch ID is committed atomically with its rows; see `last_batch`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._written: dict[str, dict[str, tuple[_VersionManifest, set[str]]]] = {}

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the store root."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return bool(self._current(name).parts)

    def read(self, name: str) -> DataFrame:
        """Read the table with its stored schema."""
        return self._rows(name, self._current(name))

    def input(self, name: str) -> DataFrame:
        """Read an input table with its declared schema. Missing columns read as null."""
        return self._rows(name, self._declared(name, self._current(name)))

    def arrivals(self, name: str, **options: object) -> Feed:
        """Stream an input table's current rows and later appends, up to the next non-append change."""
        manifest = self._current(name)
        if any("://" in part for part in manifest.parts):
            raise ValueError(f"the table {name} shares files with another store")
        append_prefix = f"{name}/{manifest.lineage}-"
        base_parts = [
            part
            for part in manifest.parts or [f"{name}.parquet"]
            if not part.startswith(append_prefix)
        ]
        pattern = (
            _escape_glob(self.root)
            + "/{"
            + ",".join(map(_escape_glob, [*base_parts, append_prefix]))
            + "*}"
        )
        rows = (
            self.spark.readStream.schema(INPUT_TABLES[name])
            .options(**options)
            .parquet(pattern)
        )
        return Feed(
            self._in_force(name, rows, manifest).drop(*_ADDRESS), manifest.lineage
        )

    def commits(self, name: str) -> DataFrame:
        """Stream one row for each existing or future commit to the table."""
        return self.spark.readStream.text(
            f"{_escape_glob(self.path(name))}/v*.json", wholetext=True
        )

    def versions(self, name: str, after: int = -1) -> list[int]:
        """Return the table's committed version numbers in ascending order."""
        candidates = (
            version for version in (0, *self._numbers(name)) if version > after
        )
        return [version for version in candidates if self._version(name, version)]

    def turnover(self, name: str, version: int) -> VersionChanges:
        """Return the rows that a version added and removed relative to the previous version.

        For a replacement this reads both versions. For an update without ``keep_replaced`` it also reads the files
        that contain the replaced rows. For any other version, the cost is proportional to the size of the change.
        """
        old, new = (
            self._declared(name, self._current(name, max_version))
            for max_version in (version - 1, version)
        )
        if new.is_compaction:
            return VersionChanges(None, None)
        if not {*old.parts, *old.retractions} <= {*new.parts, *new.retractions}:
            return VersionChanges(self._rows(name, new), self._rows(name, old))
        added_parts = sorted(set(new.parts) - set(old.parts))
        added_rows = self._read(added_parts, new.schema) if added_parts else None
        new_retractions = {
            part: row_count
            for part, row_count in new.retractions.items()
            if part not in old.retractions
        }
        if not new_retractions:
            return VersionChanges(added_rows, None)
        if new.keeps_replaced:
            return VersionChanges(
                added_rows, self._read(new_retractions, old.schema).drop(*_ADDRESS)
            )
        retracted = self._addresses(new_retractions)
        in_affected_file = col(_FILE).isin(
            [
                file
                for (file,) in self._read(new_retractions)
                .select(_FILE)
                .distinct()
                .collect()
            ]
        )
        candidates = _addressed(name, self._read(old.parts, old.schema)).where(
            in_affected_file
        )
        return VersionChanges(
            added_rows,
            candidates.join(retracted, _ADDRESS, "left_semi").drop(*_ADDRESS),
        )

    def last_batch(self, name: str, stream: str) -> int:
        """Return the last batch ID that a stream committed to the table, or -1 if there is none."""
        return self._current(name).batches.get(stream, -1)

    def fingerprint(self, name: str) -> str:
        """Return a digest that changes whenever the table does. Only externally managed parts need a file listing."""
        manifest = self._current(name)
        external_paths = (
            self._full(part)
            for part in manifest.parts
            if not part.startswith(f"{name}/")
        )
        listing = sorted(
            entry
            for path in external_paths
            for entry in files.walk_files(self.spark, path)
        )
        return hashlib.sha256(
            repr([manifest.parts, manifest.retractions, listing]).encode()
        ).hexdigest()

    def replace(
        self, name: str, frame: DataFrame, stream: str | None = None, batch: int = 0
    ) -> DataFrame:
        """Overwrite the table with a DataFrame and return the stored result. This also compacts small files."""
        lineage = uuid.uuid4().hex
        part = f"{name}/{lineage}"
        self._write(part, frame)
        manifest = _VersionManifest(
            [part],
            lineage,
            self._current(name).after(stream, batch),
            frame.schema.jsonValue(),
        )
        self._commit(name, manifest, part)
        return self._rows(name, manifest)

    def replace_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and overwrite several independent tables in parallel."""
        writes = [
            lambda name=name: self.replace(name, builders[name]()) for name in builders
        ]
        return dict(zip(builders, run_in_parallel(self.spark, *writes)))

    def append(
        self, name: str, frame: DataFrame, stream: str | None = None, batch: int = 0
    ) -> None:
        """Append rows, skipping a ``batch`` the stream already committed. New columns read as null in earlier rows."""
        old = self._current(name)
        if old.batches.get(stream, -1) >= batch:
            return
        part = f"{name}/{old.lineage}-{stream or uuid.uuid4().hex}-{batch}"
        # Reuse the output of an earlier attempt at this batch if it is complete; otherwise write to a new path.
        while not files.exists(self.spark, self.path(f"{part}/_SUCCESS")):
            if files.exists(self.spark, self.path(part)):
                part += "-again"
            else:
                self._write(part, frame)
        combined = (
            self._rows(name, old).unionByName(frame, allowMissingColumns=True)
            if old.parts
            else frame
        )
        parts = [*old.parts, part]
        schema = combined.schema.jsonValue()
        self._commit(
            name,
            _VersionManifest(
                parts, old.lineage, old.after(stream, batch), schema, old.retractions
            ),
            part,
        )

    def update(
        self,
        name: str,
        select_rows: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        source_store: TableStore | None = None,
        stream: str | None = None,
        batch: int = 0,
        keep_replaced: bool = False,
    ) -> DataFrame:
        """Replace the rows matched by ``select_rows`` with the result of applying ``transform`` to them.

        ``transform`` may add or drop rows and add columns. The update is merge-on-read, so no file is rewritten: new
        rows are appended, and old rows are retracted by listing their files and row indices. The bytes written are
        therefore proportional to the size of the update, however many files it touches. With a ``source_store``, that
        store's table is left unchanged and the result, which shares its files, is committed to this store.

        With ``keep_replaced``, the retraction list also holds the old rows. ``transform`` and `turnover` then read
        them from there, so one table scan serves all three.
        """
        in_place = source_store is None or source_store.root == self.root
        old = self._current(name) if in_place else source_store._for_sharing(name)
        live_rows = self._in_force(
            name, self._read(old.parts or [f"{name}.parquet"], old.schema), old
        )
        existing_rows = live_rows.drop(*_ADDRESS)
        lineage = uuid.uuid4().hex
        part = f"{name}/{lineage}"
        retraction_part = f"{name}/retracted-{lineage}"

        def write_added_rows(replaced_rows: DataFrame) -> dict:
            added_rows = existing_rows.limit(0).unionByName(
                transform(replaced_rows), allowMissingColumns=True
            )
            self._write(part, added_rows)
            return added_rows.schema.jsonValue()

        if keep_replaced:
            new_retractions = self._write_addresses(
                retraction_part,
                select_rows(live_rows).to(live_rows.schema),
                with_rows=True,
            )
            schema = write_added_rows(
                self._read([retraction_part], existing_rows.schema.jsonValue())
            )
        else:
            write_retractions = partial(
                self._write_addresses, retraction_part, select_rows(live_rows)
            )
            schema, new_retractions = run_in_parallel(
                self.spark,
                partial(write_added_rows, select_rows(existing_rows)),
                write_retractions,
            )
        batches = self._current(name).after(stream, batch)
        retractions = old.retractions | new_retractions
        # A copy also inherits the source store's retraction lists, which may hold only addresses.
        keeps_replaced = keep_replaced and in_place
        manifest = _VersionManifest(
            [*old.parts, part],
            lineage,
            batches,
            schema,
            retractions,
            keeps_replaced=keeps_replaced,
        )
        self._commit(name, manifest, part, retraction_part)
        if (
            sum(retractions.values()) > MAX_RETRACTED_ROWS
            or len(retractions) > MAX_RETRACTION_LISTS
        ):
            return self.compact(name)
        return self._rows(name, manifest)

    def compact(self, name: str) -> DataFrame:
        """Rewrite files that reach `COMPACTION_THRESHOLD`, and merge the remaining retractions into one list.

        More files are rewritten, highest retracted fraction first, until that list is at most half of
        `MAX_RETRACTED_ROWS`. It can then be broadcast, so reading the table never requires a shuffle.
        """
        old = self._current(name)
        if not old.retractions:
            return self._rows(name, old)
        addresses = self._read(old.retractions)
        remaining_retractions = sum(old.retractions.values())
        rows = _addressed(name, self._read(old.parts, old.schema))
        row_counts = rows.groupBy(_FILE, col("_metadata.file_path")).count()
        file_stats = row_counts.join(
            addresses.groupBy(_FILE).agg(F.count("*").alias("retracted")), _FILE, "left"
        ).fillna(0)
        root_prefix = f"{self._qualified(self.root)}/"
        retained_files = []
        files_to_rewrite = {}
        for file, uri, row_count, retracted_count in file_stats.orderBy(
            expr("retracted / count").desc(), _FILE
        ).collect():
            if (
                retracted_count >= COMPACTION_THRESHOLD * row_count
                or 2 * remaining_retractions > MAX_RETRACTED_ROWS
            ):
                files_to_rewrite[file], remaining_retractions = (
                    files.normalize_path(uri),
                    remaining_retractions - retracted_count,
                )
            else:
                retained_files.append(
                    files.normalize_path(uri).removeprefix(root_prefix)
                )
        lineage = uuid.uuid4().hex
        part = f"{name}/{lineage}"
        retraction_part = f"{name}/retracted-{lineage}"
        self._write(
            part,
            self._in_force(
                name, self._read(files_to_rewrite.values(), old.schema), old
            ).drop(*_ADDRESS),
        )
        retractions = self._write_addresses(
            retraction_part, addresses.where(~col(_FILE).isin(list(files_to_rewrite)))
        )
        manifest = _VersionManifest(
            [*sorted(retained_files), part],
            lineage,
            old.batches,
            old.schema,
            retractions,
            is_compaction=True,
        )
        self._commit(name, manifest, part, retraction_part)
        return self._rows(name, manifest)

    def merge_columns(self, name: str, results: DataFrame, key: str) -> DataFrame:
        """Left-join result columns onto a table, replacing same-named ones. ``key`` must be unique in ``results``."""
        existing_rows = self.read(name).drop(
            *(column for column in results.columns if column != key)
        )
        return self.replace(name, existing_rows.join(results, key, "left"))

    def discard_superseded(self, name: str, keep: int = 3) -> None:
        """Delete files written by this instance that its last ``keep`` versions no longer reference.

        Those versions are retained for concurrent readers.
        """
        written = self._written.get(name, {})
        recent_manifests = [manifest for manifest, _ in written.values()][
            -max(1, keep) :
        ]
        referenced_parts = (
            part
            for manifest in recent_manifests
            for part in (*manifest.parts, *manifest.retractions)
        )
        in_use = {"/".join(part.split("/")[:2]) for part in referenced_parts}
        for manifest_path, (_, folders) in list(written.items()):
            for folder in folders - in_use:
                files.delete_owned_path(self.spark, self.path(folder))
            folders &= in_use
            if not folders:
                files.delete_owned_path(self.spark, manifest_path)
                del written[manifest_path]

    def _write(self, part: str, frame: DataFrame) -> None:
        frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self.path(part))

    def _write_addresses(
        self, part: str, rows: DataFrame, with_rows: bool = False
    ) -> dict[str, int]:
        retracted = rows if with_rows else rows.select(*_ADDRESS)
        _, count = store_with_observed_metric(
            retracted, "count(*)", partial(self._write, part)
        )
        return {part: count} if count else {}

    def _commit(self, name: str, manifest: _VersionManifest, *new_folders: str) -> None:
        manifest_path = self.path(
            f"{name}/v{max(self._numbers(name), default=0) + 1:08d}.json"
        )
        files.write_json_atomic(self.spark, manifest_path, asdict(manifest))
        self._written.setdefault(name, {})[manifest_path] = manifest, set(new_folders)

    def _current(self, name: str, max_version: int | None = None) -> _VersionManifest:
        versions = (
            version
            for version in (*reversed(self._numbers(name)), 0)
            if max_version is None or version <= max_version
        )
        return next(
            filter(None, (self._version(name, version) for version in versions)),
            _VersionManifest(),
        )

    def _version(self, name: str, version: int) -> _VersionManifest | None:
        if version == 0:
            return (
                _VersionManifest([f"{name}.parquet"])
                if files.exists(self.spark, self.path(f"{name}.parquet"))
                else None
            )
        document = files.read_json(self.spark, self.path(f"{name}/v{version:08d}.json"))
        return _VersionManifest(**document) if document else None

    def _numbers(self, name: str) -> list[int]:
        children = files.list_child_names(self.spark, self.path(name))
        return [
            int(match[1])
            for match in map(_VERSION_FILE_PATTERN.fullmatch, children)
            if match
        ]

    def _declared(self, name: str, manifest: _VersionManifest) -> _VersionManifest:
        return (
            replace(manifest, schema=INPUT_TABLES[name].jsonValue())
            if name in INPUT_TABLES
            else manifest
        )

    def _for_sharing(self, name: str) -> _VersionManifest:
        manifest = self._current(name)
        parts = [
            self._qualified(self._full(part))
            for part in manifest.parts or [f"{name}.parquet"]
        ]
        retractions = {
            self._qualified(self._full(part)): row_count
            for part, row_count in manifest.retractions.items()
        }
        return replace(manifest, parts=parts, retractions=retractions)

    def _qualified(self, path: str) -> str:
        return files.normalize_path(files.qualified(self.spark, path))

    def _full(self, part: str) -> str:
        return part if "://" in part else self.path(part)

    def _read(self, parts: Iterable[str], schema: dict | None = None) -> DataFrame:
        reader = (
            self.spark.read.schema(StructType.fromJson(schema))
            if schema
            else self.spark.read
        )
        return reader.parquet(*map(self._full, parts))

    def _addresses(self, retractions: Mapping[str, int]) -> DataFrame:
        addresses = self._read(
            retractions, StructType().add(_FILE, "long").add(_ROW, "long").jsonValue()
        )
        return addresses.hint(
            "broadcast" if sum(retractions.values()) <= MAX_RETRACTED_ROWS else "merge"
        )

    def _in_force(
        self, name: str, rows: DataFrame, manifest: _VersionManifest
    ) -> DataFrame:
        """Add row addresses to a scan and filter out the rows that the manifest retracts."""
        rows = _addressed(name, rows)
        return (
            rows.join(self._addresses(manifest.retractions), _ADDRESS, "left_anti")
            if manifest.retractions
            else rows
        )

    def _rows(self, name: str, manifest: _VersionManifest) -> DataFrame:
        rows = self._read(manifest.parts or [f"{name}.parquet"], manifest.schema)
        return (
            self._in_force(name, rows, manifest).drop(*_ADDRESS)
            if manifest.retractions
            else rows
        )


def _addressed(name: str, scan: DataFrame) -> DataFrame:
    """Add file ID and row index columns. The ID hashes the table-relative path so that the store can be moved."""
    relative_path = substring_index("_metadata.file_path", f"/{name}", -1)
    return scan.withColumns(
        {_FILE: xxhash64(relative_path), _ROW: col("_metadata.row_index")}
    )


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTERS.sub(r"\\\1", path)
