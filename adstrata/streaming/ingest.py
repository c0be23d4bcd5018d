"""Exactly-once streaming ingestion of export files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from adstrata.runtime import run_in_parallel
from adstrata.schema import REPORT_SOURCES
from adstrata.sources.csv_export import Export
from adstrata.sources.store import Feed, TableStore
from adstrata.streaming.feeds import start, read_stream_id

INGESTED_FILES = "ingested_files"
REJECTED_RECORDS = "rejected_records"


def ingest_export(
    arriving: Feed, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append the records of incoming files (``file_id``, ``source_name``, ``csv_text``) to their tables.

    The tables may have been created by a batch load. Each tracks its last committed batch ID, so no file is lost or
    duplicated, wherever the job stopped. Files with an already ingested ID are skipped, so the table of incoming
    files can also be safely rewritten.
    """

    def append_rows(batch_id: int, name: str, rows: DataFrame) -> None:
        store.append(
            name,
            rows.withColumnRenamed("file", "file_id"),
            read_stream_id(store, INGESTED_FILES),
            batch_id,
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if store.exists(INGESTED_FILES):
            batch = batch.join(store.read(INGESTED_FILES), "file_id", "left_anti")
        export = Export.from_texts(batch)
        tables = {
            source: export.accepted(source, layout.width)
            for source, layout in export.layouts().items()
        }
        tables[REJECTED_RECORDS] = export.rejected()
        run_in_parallel(
            batch.sparkSession,
            *(partial(append_rows, batch_id, *table) for table in tables.items()),
        )
        append_rows(batch_id, INGESTED_FILES, export.files.drop("header"))

    return start(arriving.rows, store, INGESTED_FILES, write_batch, every)


def build_ingest_report(store: TableStore) -> DataFrame:
    """Return one row per ingested file, with its status and its stored and rejected row counts."""

    def read_ingested_rows(name: str, *columns: str) -> DataFrame:
        table = store.read(name)
        # A table written only by a batch load has no rows from streamed files.
        ingested_rows = (
            table
            if "file_id" in table.columns
            else table.limit(0).selectExpr("0L AS file_id")
        )
        return ingested_rows.selectExpr("file_id", *columns)

    parts = [
        read_ingested_rows(INGESTED_FILES, "0 AS stored", "0 AS rejected"),
        read_ingested_rows(REJECTED_RECORDS, "0", "1"),
    ]
    parts += [
        read_ingested_rows(source, "1", "0")
        for source in REPORT_SOURCES
        if store.exists(source)
    ]
    counts = (
        reduce(DataFrame.union, parts)
        .groupBy("file_id")
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("rejected").alias("rejected_rows"),
        )
    )
    status = when(col("source_name").isin(list(REPORT_SOURCES)), "loaded").otherwise(
        "ignored"
    )
    return (
        read_ingested_rows(INGESTED_FILES, "source_name")
        .withColumn("status", status)
        .join(counts, "file_id")
    )
