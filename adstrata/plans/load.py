"""Load job: ingest the downloaded CSV export into tables and record each load in the snapshot log."""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from adstrata.runtime import run_in_parallel, create_local_df
from adstrata.schema import REPORT_SOURCES
from adstrata.sources.csv_export import Export, SourceLayout
from adstrata.sources.store import TableStore

log = logging.getLogger(__name__)

REJECTED_RECORDS = "rejected_records"
SNAPSHOT_LOG = "snapshot_log"
UNKNOWN_REPORT_DATE = "unknown"

_SNAPSHOT_SCHEMA = (
    "load_no int, snapshot_taken_at string, report_data_updated_date string"
)
_REPORT_SCHEMA = (
    "source_name string, status string, row_count bigint, rejected_count bigint, column_count int,"
    " null_cells bigint, missing_columns string"
)


def load_export(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Overwrite the table for each source that has files, log the load and return a per-source report.

    Missing sources and columns are logged as warnings. Records with too many fields or an unclosed quote
    are written to ``rejected_records``.
    """
    store = TableStore(spark, output_folder)
    export = Export.from_folder(spark, input_folder)
    layouts = export.layouts()

    def write_rejected_records() -> dict[str, int]:
        return dict(
            store.replace(REJECTED_RECORDS, export.rejected())
            .groupBy("source_name")
            .count()
            .collect()
        )

    load_tasks = (
        partial(_load_source, store, export, source, layout)
        for source, layout in layouts.items()
    )
    rejected_counts, *load_counts = run_in_parallel(
        spark, write_rejected_records, *load_tasks
    )
    counts_by_source = dict(zip(layouts, load_counts))
    log_snapshot(
        store,
        (
            read_report_date(store)
            if "last_updated" in counts_by_source
            else UNKNOWN_REPORT_DATE
        ),
    )

    report_rows = []
    for source, schema in REPORT_SOURCES.items():
        if source not in counts_by_source:
            log.warning("the export has no file of %s", source)
            report_rows.append((source, "skipped", None, None, None, None, None))
            continue
        columns, (row_count, null_count) = (
            layouts[source].columns,
            counts_by_source[source],
        )
        if missing_columns := ",".join(sorted(set(schema.names) - set(columns))):
            log.warning("no file of %s has the columns %s", source, missing_columns)
        report_rows.append(
            (
                source,
                "loaded",
                row_count,
                rejected_counts.get(source, 0),
                len(columns),
                null_count,
                missing_columns,
            )
        )
    return create_local_df(spark, report_rows, _REPORT_SCHEMA)


def _load_source(
    store: TableStore, export: Export, source: str, layout: SourceLayout
) -> tuple[int, int]:
    """Write one source table and return its row count and total null count."""
    # Parquet requires at least one column, so fall back to the file name if the source has none.
    stored_df = store.replace(
        source, export.accepted(source, layout.width).select(layout.columns or "file")
    )
    row_count, *non_null_counts = stored_df.agg(
        count("*"), *map(count, layout.columns)
    ).first()
    return row_count, row_count * len(non_null_counts) - sum(non_null_counts)


def read_report_date(store: TableStore) -> str:
    """Return the loaded report's last-updated date, or 'unknown' if its table is missing, unreadable or empty."""
    if not store.exists("last_updated"):
        return UNKNOWN_REPORT_DATE
    try:
        (report_date,) = (
            store.input("last_updated")
            .agg(F.max("report_data_updated_time_pt"))
            .first()
        )
    except (PySparkException, Py4JJavaError):
        log.warning("the table last_updated in %s cannot be read", store.root)
        return UNKNOWN_REPORT_DATE
    return UNKNOWN_REPORT_DATE if report_date is None else report_date


def read_snapshot_log(store: TableStore) -> DataFrame:
    """Read the snapshot log, or return an empty DataFrame if nothing has been loaded yet."""
    return (
        store.read(SNAPSHOT_LOG)
        if store.exists(SNAPSHOT_LOG)
        else create_local_df(store.spark, [], _SNAPSHOT_SCHEMA)
    )


def log_snapshot(store: TableStore, report_date: str) -> None:
    """Append an entry to the snapshot log. Timestamps never decrease, even if the system clock moves backward."""
    last_load_no, last_timestamp = (
        read_snapshot_log(store)
        .agg(F.max("load_no"), F.max("snapshot_taken_at"))
        .first()
    )
    now = datetime.now(UTC).isoformat(timespec="microseconds")
    entry = ((last_load_no or 0) + 1, max(now, last_timestamp or now), report_date)
    store.append(SNAPSHOT_LOG, create_local_df(store.spark, [entry], _SNAPSHOT_SCHEMA))
