"""Queries that profile the loaded tables and summarize the region's advertisers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from adstrata.operators import profiling, regional
from adstrata.operators.creatives import filter_attributed
from adstrata.plans.inspection import (
    COUNTED_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    inspect_tables,
)
from adstrata.queries.inputs import read_region_ads, table
from adstrata.runtime import new_scratch_path
from adstrata.schema import REPORT_SOURCES
from adstrata.sources.store import TableStore


def _read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: table(spark, folder, name) for name in names}


def inspect_loaded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full inspection and return each table's size, null count, week range and advertiser coverage."""
    return inspect_tables(spark, folder, new_scratch_path(spark, "inspection"))[
        "table_overview"
    ]


def column_type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each column's stored type and the narrowest type that fits its values."""
    store = TableStore(spark, folder)
    return profiling.column_types(
        {name: store.read(name) for name in REPORT_SOURCES if store.exists(name)}
    )


def numeric_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count, distinct count, range, mean and median of each numeric model input column."""
    return profiling.numeric_profile(
        _read_tables(spark, folder, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )


def text_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count, distinct count and sample values of each text column used by the models."""
    return profiling.text_profile(
        _read_tables(spark, folder, TEXT_COLUMNS), TEXT_COLUMNS
    )


def column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the ad table in a single pass, using approximate distinct counts and medians."""
    return profiling.estimated_profile(
        table(spark, folder, "creative_stats"), NUMERIC_COLUMNS["creative_stats"]
    )


def us_state_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct US states in the advertiser geographic spend table."""
    return profiling.state_coverage(table(spark, folder, "advertiser_geo_spend"))


def unmatched_advertiser_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return advertiser IDs that appear in ``advertiser_stats`` or ``creative_stats``, but not both."""
    return profiling.unmatched_advertisers(
        _read_tables(spark, folder, ("advertiser_stats", "creative_stats"))
    )


def creative_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of impression buckets and ad types across all ads."""
    return profiling.value_counts(
        table(spark, folder, "creative_stats"), COUNTED_COLUMNS
    )


def region_advertisers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ads that target the region, grouped by advertiser."""
    return regional.advertisers(read_region_ads(spark, folder))


def region_top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 advertisers by total spend among those that target the region."""
    return regional.top_spenders(
        table(spark, folder, "advertiser_stats"), read_region_ads(spark, folder)
    )


def region_spend_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of lifetime spend for the advertisers that target the region."""
    return regional.spend_buckets(
        table(spark, folder, "advertiser_stats"), read_region_ads(spark, folder)
    )


def region_ad_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the region's ads by type."""
    return regional.ad_type_mix(read_region_ads(spark, folder))


def region_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per column in the ads used to build features, omitting columns with no nulls."""
    return profiling.null_counts(filter_attributed(read_region_ads(spark, folder)))


def region_parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report impression parsing results and targeting rates for the ads used to build features."""
    return regional.parse_quality(read_region_ads(spark, folder))
