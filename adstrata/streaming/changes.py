"""Change data feeds for tables, and aggregates maintained incrementally from them across loads and updates.

These streams are triggered by a table's commits and process its versions in order. Each write commits the source
version number atomically with its rows, so every version is processed exactly once wherever a job stops, and
uncommitted versions are never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from adstrata.operators.changes import net_changes, rollup_from_sums, rollup_sums
from adstrata.operators.joins import KeySet
from adstrata.runtime import materialize
from adstrata.schema import ADVERTISER, CALIFORNIA, Region
from adstrata.sources.store import TableStore, VersionChanges
from adstrata.streaming.feeds import start

CURRENT_ROLLUP = "current_creative_rollup"

_VERSION_KEY = "version"


def change_feed_name(name: str) -> str:
    """Return the name of the table that stores a table's change feed."""
    return f"{name}_changes"


def publish_changes(
    source_store: TableStore,
    name: str,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the rows that each table version adds (``change`` 1) or retracts (-1) to the table's change feed.

    Rows rewritten unchanged are omitted, and summing the changes up to any ``table_version`` reproduces that version.
    The cost of an append or update is roughly proportional to its size; a replacement shuffles both versions once.
    Files added externally to ``<name>.parquet`` after the first start create no version and are not picked up.
    """

    def publish_version(version: int, version_changes: VersionChanges) -> None:
        changes = net_changes(*version_changes).select(
            lit(version).alias("table_version"), "*"
        )
        store.append(change_feed_name(name), changes, _VERSION_KEY, version)

    return _stream_table_versions(
        source_store,
        name,
        store,
        change_feed_name(name),
        publish_version,
        trigger_interval,
    )


def track_rollup_from_changes(
    feed_store: TableStore,
    store: TableStore,
    region: Region = CALIFORNIA,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the creative rollup for the ad table's latest version, using only its change feed.

    Each advertiser's row also stores the exact sums that its metrics are derived from, and only changed advertisers
    are written. An advertiser with no ads left in the region is deleted.
    """

    def apply_changes(version: int, version_changes: VersionChanges) -> None:
        if version_changes.taken_out is not None:
            raise ValueError("a change feed may only be appended to")
        sums = rollup_sums(version_changes.stored, region)
        if not store.exists(CURRENT_ROLLUP):
            store.replace(CURRENT_ROLLUP, rollup_from_sums(sums), _VERSION_KEY, version)
            return
        sums = materialize(sums)
        changed_advertisers = KeySet.of(sums, ADVERTISER)
        store.update(
            CURRENT_ROLLUP,
            changed_advertisers.keep,
            lambda rows: rollup_from_sums(rows, sums),
            stream=_VERSION_KEY,
            batch=version,
            keep_replaced=True,
        )
        store.discard_superseded(CURRENT_ROLLUP)

    return _stream_table_versions(
        feed_store,
        change_feed_name("creative_stats"),
        store,
        CURRENT_ROLLUP,
        apply_changes,
        trigger_interval,
    )


def _stream_table_versions(
    source_store: TableStore,
    name: str,
    store: TableStore,
    target: str,
    process_version: Callable[[int, VersionChanges], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_version`` for each table version that has changes and is not yet committed to the target."""

    def process_pending_versions(initial_only: bool = False) -> None:
        for version in source_store.versions(
            name, after=store.last_batch(target, _VERSION_KEY)
        ):
            if initial_only and version > 0:
                return
            version_changes = source_store.turnover(name, version)
            if any(rows is not None for rows in version_changes):
                process_version(version, version_changes)

    # Version 0 has no commit to trigger the stream, so process it up front.
    process_pending_versions(initial_only=True)
    return start(
        source_store.commits(name),
        store,
        target,
        lambda *_: process_pending_versions(),
        trigger_interval,
    )
