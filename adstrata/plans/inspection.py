"""Inspection job: profile the loaded tables and check data quality before feature engineering."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adstrata.operators import profiling, regional
from adstrata.operators.creatives import region_ads
from adstrata.runtime import run_in_parallel, create_local_df
from adstrata.schema import CALIFORNIA, REPORT_SOURCES, Region
from adstrata.sources.store import TableStore

log = logging.getLogger(__name__)

# Columns used by the dashboard and the models.
NUMERIC_COLUMNS = {
    "advertiser_stats": ("spend_usd", "total_creatives"),
    "creative_stats": ("num_of_days", "spend_range_min_usd", "spend_range_max_usd"),
    "weekly_spend": ("spend_usd",),
    "advertiser_geo_spend": ("spend_usd",),
}
TEXT_COLUMNS = {
    "advertiser_stats": ("advertiser_name", "regions", "elections"),
    "creative_stats": (
        "ad_type",
        "impressions",
        "age_targeting",
        "gender_targeting",
        "geo_targeting_included",
        "geo_targeting_excluded",
    ),
    "weekly_spend": ("week_start_date",),
    "advertiser_geo_spend": ("country", "country_subdivision_primary"),
}
COUNTED_COLUMNS = ("impressions", "ad_type")


def inspect_tables(
    spark: SparkSession,
    tables_folder: str,
    output_folder: str,
    region: Region = CALIFORNIA,
) -> dict[str, DataFrame]:
    """Write each inspection report as a table and return the stored tables by name.

    Missing tables and columns are listed in ``absent_columns`` and excluded from the profiles.
    """
    input_store = TableStore(spark, tables_folder)
    output_store = TableStore(spark, output_folder)
    table_names = [name for name in REPORT_SOURCES if input_store.exists(name)]
    if not table_names:
        raise FileNotFoundError(f"no report table in {tables_folder}")
    tables = dict(
        zip(
            table_names,
            run_in_parallel(
                spark, *(partial(input_store.read, name) for name in table_names)
            ),
        )
    )
    missing_columns = [
        (name, column)
        for name, schema in REPORT_SOURCES.items()
        for column in schema.names
        if name not in tables or column not in tables[name].columns
    ]
    for name, column in missing_columns:
        log.warning("the column %s.%s is absent", name, column)

    def filter_existing_columns(
        columns_by_table: profiling.Columns,
    ) -> profiling.Columns:
        return {
            name: [c for c in columns if (name, c) not in missing_columns]
            for name, columns in columns_by_table.items()
        }

    def read_input_or_empty(name: str) -> DataFrame:
        return (
            input_store.input(name)
            if name in tables
            else create_local_df(spark, [], REPORT_SOURCES[name].toDDL())
        )

    stats_df = read_input_or_empty("advertiser_stats")
    ads_df = read_input_or_empty("creative_stats")
    region_ads_df = region_ads(ads_df, region)
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "numeric_profile": lambda: profiling.numeric_profile(
            tables, filter_existing_columns(NUMERIC_COLUMNS)
        ),
        "text_profile": lambda: profiling.text_profile(
            tables, filter_existing_columns(TEXT_COLUMNS)
        ),
        "table_overview": lambda: profiling.table_overview(tables),
        "column_types": lambda: profiling.column_types(tables),
        "absent_columns": lambda: create_local_df(
            spark, missing_columns, "table_name string, column_name string"
        ),
        "state_coverage": lambda: profiling.state_coverage(
            read_input_or_empty("advertiser_geo_spend")
        ),
        "value_counts": lambda: profiling.value_counts(ads_df, COUNTED_COLUMNS),
        "region_top_spenders": lambda: regional.top_spenders(stats_df, region_ads_df),
        "region_spend_buckets": lambda: regional.spend_buckets(stats_df, region_ads_df),
        "region_ad_type_mix": lambda: regional.ad_type_mix(region_ads_df),
    }
    return output_store.replace_all(report_builders)
