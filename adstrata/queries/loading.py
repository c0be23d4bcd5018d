"""Queries for CSV export ingestion and the snapshot log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstrata.plans import load
from adstrata.queries.inputs import create_scratch_store, table
from adstrata.sources.csv_export import Export
from adstrata.sources.store import TableStore


def load_creative_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ad files into one typed table with normalized nulls, quarantining records with too many fields."""
    export = Export.from_texts(
        table(spark, folder, "export_files").where("source_name = 'creative_stats'")
    )

    def read_accepted_ads() -> DataFrame:
        max_field_count = max(
            (layout.width for layout in export.layouts().values()), default=0
        )
        return export.accepted("creative_stats", max_field_count).drop("file")

    tables = create_scratch_store(spark, "load").replace_all(
        {"creative_stats": read_accepted_ads, load.REJECTED_RECORDS: export.rejected}
    )
    return tables["creative_stats"]


def rejected_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records a load would reject, each with its source file, field count and rejection reason."""
    return (
        Export.from_texts(table(spark, folder, "export_files"))
        .rejected()
        .withColumnRenamed("file", "file_id")
    )


def export_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which export columns would be kept, dropped or missing, and in how many files."""
    return Export.from_texts(
        table(spark, folder, "export_files"), only_headers=True
    ).header_audit()


def snapshot_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append three snapshot log entries, the second without a report date, and return the log."""
    input_store = TableStore(spark, folder)
    log_store = create_scratch_store(spark, "load")
    for source in (input_store, log_store, input_store):
        load.log_snapshot(log_store, load.read_report_date(source))
    return load.read_snapshot_log(log_store)
