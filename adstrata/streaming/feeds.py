"""Helpers for reading input tables as streams and upserting streams into stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.runtime import materialize
from adstrata.sources import files
from adstrata.sources.store import Feed, TableStore


def read_feed(store: TableStore, name: str, files_per_batch: int | None = None) -> Feed:
    """Read an input table as a stream of its incoming Parquet files.

    A running stream does not see updates or reloads. If restarted after one, it reads the whole new table under a
    new lineage. To process such changes incrementally as they happen, see `streaming.changes`.
    """
    return store.arrivals(
        name,
        **({} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}),
    )


def start(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a checkpointed streaming query. Without a ``trigger_interval``, it processes available data and stops."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.path(f"progress/{name}"))
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


def read_stream_id(store: TableStore, name: str) -> str:
    """Return the query ID of a started stream, which is stable as long as its checkpoint is retained."""
    return files.read_json(store.spark, store.path(f"progress/{name}/metadata"))["id"]


def start_upsert_stream(
    changes: Feed,
    store: TableStore,
    name: str,
    key: str,
    trigger_interval: str | None = None,
    merge_rows: Callable[[DataFrame, DataFrame], DataFrame] = lambda _, batch: batch,
) -> StreamingQuery:
    """Upsert each micro-batch into a stored table by key.

    ``merge_rows(existing_rows, batch)`` returns the replacements for the existing rows that match the batch's keys.
    It must be idempotent, because a batch is replayed if the job stops before checkpointing it. Each lineage of the
    feed has its own checkpoint and state, and its first batch overwrites the table, so nothing is counted twice.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            store.replace(name, merge_rows(batch.limit(0), batch))
            return
        batch = materialize(batch)
        batch_keys = prepare_unsized_lookup(
            batch.select(col(key).alias("arriving_key")).distinct()
        )

        def select_matching_rows(existing_rows: DataFrame) -> DataFrame:
            return existing_rows.join(
                batch_keys, col(key).eqNullSafe(col("arriving_key")), "left_semi"
            )

        store.update(name, select_matching_rows, lambda rows: merge_rows(rows, batch))
        store.discard_superseded(name)

    return start(
        changes.rows, store, f"{name}-{changes.lineage}", upsert_batch, trigger_interval
    )
