"""Build one behavioural feature row per advertiser from ads, weekly spend and state spend.

Each fact table is scanned once and aggregated map-side before the shuffle, so a skewed advertiser with
a third of the rows produces one partial row per task. All joins are between advertiser-level results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from adstrata.functions.numeric import null_to_zero, ratio_or_zero
from adstrata.functions.text import to_number
from adstrata.operators import creatives
from adstrata.operators.points import MAX_COHORTS
from adstrata.runtime import create_local_df
from adstrata.schema import ADVERTISER, CALIFORNIA, STATE, Region
from adstrata.sources.store import TableStore

SUBDIVISION = "country_subdivision_primary"

AD_MEANS = {
    "avg_ad_spend": "spend_midpoint_usd",
    "avg_impressions": "impressions_midpoint",
    "avg_cpi": "cost_per_impression",
    "avg_ad_duration": "double(duration_days)",
    "pct_video": "int(ad_type <=> 'VIDEO')",
    "pct_text": "int(ad_type <=> 'TEXT')",
    "pct_image": "int(ad_type <=> 'IMAGE')",
    "avg_geo_targets": "geo_targets",
    "pct_age_targeted": "age_targeted",
    "pct_gender_targeted": "gender_targeted",
    "avg_pct_target_young": "pct_target_young",
    "avg_pct_target_middle": "pct_target_middle",
    "avg_pct_target_older": "pct_target_older",
    "pct_female_only": "female_only",
    "pct_male_only": "male_only",
    "avg_ca_districts": "ca_districts",
    "has_district_targeting": "int(ca_districts > 0)",
}
# The means share one count; ``avg`` would shuffle a count for each of them.
AD_MEASURES = {"ca_ad_count": "count(ad_id)"} | {
    name: f"sum({x}) / count(*)" for name, x in AD_MEANS.items()
}
_AD_QUALITY_METRICS = {
    "ads": "count(*)",
    "impressions_unreadable": "sum(int(NOT impressions_readable))",
    # Top five unparseable values from a fixed-size sketch. Request six because one of them may be null.
    "unreadable_examples": """slice(array_compact(
        approx_top_k(if(impressions_readable, NULL, impressions), 6, 1000).item), 1, 5)""",
    "age_targeted_ads": "sum(age_targeted)",
    "gender_targeted_ads": "sum(gender_targeted)",
    "district_targeted_ads": "sum(int(ca_districts > 0))",
}
WEEKLY_MEASURES = {
    "weeks_active": "count_if(spend > 0)",
    "spend_consistency": "if(count(*) > 1 AND avg(spend) > 0, stddev_samp(spend) / avg(spend), 0)",
    "max_weekly_spend": "max(spend)",
    "pct_spend_in_peak_week": "if(sum(spend) > 0, max(spend) / sum(spend), 0)",
}


def _hhi_sql(scale: float) -> str:
    scaled = f"(spend * {scale}D)"
    return f"try_divide(try_divide(sum({scaled} * {scaled}), sum({scaled})), sum({scaled}))"


_GEO_SPREAD_MEASURES = {
    "num_states": f"count(DISTINCT {SUBDIVISION})",
    "geo_total": "sum(spend)",
    # Sum the squares at three scales in a single pass, then pick the scale that avoids overflow and underflow.
    "geo_hhi": f"""zeroifnull(CASE WHEN max(abs(spend)) > 1e100 THEN {_hhi_sql(2.0**-664)}
        WHEN max(abs(spend)) < 1e-100 THEN {_hhi_sql(2.0**664)} ELSE {_hhi_sql(1.0)} END)""",
}
GEO_MEASURES = ("num_states", "pct_spend_ca", "geo_hhi")
FEATURE_COLUMNS = (
    ADVERTISER,
    "advertiser_name",
    "total_spend",
    "total_creatives",
    *AD_MEASURES,
    *WEEKLY_MEASURES,
    *GEO_MEASURES,
)


class FeatureInputs(NamedTuple):
    """The four report tables that features are built from."""

    advertiser_stats: DataFrame
    creative_stats: DataFrame
    weekly_spend: DataFrame
    advertiser_geo_spend: DataFrame

    @classmethod
    def read(cls, store: TableStore) -> FeatureInputs:
        return cls(*(store.input(name) for name in cls._fields))


def _agg_columns(measures: dict[str, str]) -> list[Column]:
    return [F.expr(f"{expr} AS {name}") for name, expr in measures.items()]


def with_spend(df: DataFrame) -> DataFrame:
    """Filter to rows with an advertiser and parse ``spend_usd`` into ``spend``, using 0 if it is unparseable."""
    return creatives.filter_attributed(df).withColumn(
        "spend", null_to_zero(to_number(col("spend_usd")))
    )


def with_ad_measures(ads: DataFrame, state_code: Column) -> DataFrame:
    """Filter to ads with an advertiser and add the columns that `AD_MEANS` averages."""
    return (
        creatives.filter_attributed(ads)
        .transform(creatives.with_cost_metrics)
        .transform(creatives.with_geo_targeting, state_code)
        .transform(creatives.with_audience_targeting)
    )


def _observe_quality(
    df: DataFrame, raw_columns: Sequence[str], quality: Observation
) -> DataFrame:
    null_counts = ", ".join(
        f"'{name}', count(*) - count({name})" for name in raw_columns
    )
    return df.observe(
        quality, *_agg_columns({**_AD_QUALITY_METRICS, "nulls": f"map({null_counts})"})
    )


def creative_rollup(
    ads: DataFrame, region: Region = CALIFORNIA, quality: Observation | None = None
) -> DataFrame:
    """Aggregate spend, format and targeting measures of the region's ads by advertiser (batch or streaming).

    If given, the ``quality`` observation counts nulls, unparseable impressions and targeted ads in the same pass,
    which avoids a second scan of the largest table.
    """
    enriched_df = with_ad_measures(creatives.region_ads(ads, region), lit(region.code))
    if quality is not None:
        enriched_df = _observe_quality(enriched_df, ads.columns, quality)
    return enriched_df.groupBy(ADVERTISER).agg(*_agg_columns(AD_MEASURES))


def weekly_cadence(weekly: DataFrame) -> DataFrame:
    """Compute spend consistency measures per advertiser, treating each row as one week (batch or streaming)."""
    return with_spend(weekly).groupBy(ADVERTISER).agg(*_agg_columns(WEEKLY_MEASURES))


def geo_concentration(geo_df: DataFrame, region: Region = CALIFORNIA) -> DataFrame:
    """Compute each advertiser's state count, share of spend in the region and Herfindahl-Hirschman index (HHI)."""
    region_spend = F.sum(when(col(SUBDIVISION).isin(*region), col("spend"))).alias(
        "region_spend"
    )
    spread_df = (
        with_spend(geo_df)
        .groupBy(ADVERTISER)
        .agg(*_agg_columns(_GEO_SPREAD_MEASURES), region_spend)
    )
    return _with_region_share(spread_df).select(ADVERTISER, *GEO_MEASURES)


def _with_region_share(spread: DataFrame) -> DataFrame:
    return spread.withColumn(
        "pct_spend_ca", ratio_or_zero(null_to_zero("region_spend"), col("geo_total"))
    )


def advertiser_totals(stats_df: DataFrame) -> DataFrame:
    """Select each registered advertiser's name and lifetime totals, using 0 for unparseable values."""
    return stats_df.select(
        ADVERTISER,
        "advertiser_name",
        null_to_zero(to_number(col("spend_usd"))).alias("total_spend"),
        null_to_zero(to_number(col("total_creatives"))).alias("total_creatives"),
    )


def build_features_with_nulls(
    inputs: FeatureInputs,
    region: Region = CALIFORNIA,
    quality: Observation | None = None,
) -> DataFrame:
    """Build the feature table, leaving nulls where an advertiser has no weekly or no geographic rows."""
    return (
        creative_rollup(inputs.creative_stats, region, quality)
        .join(advertiser_totals(inputs.advertiser_stats), ADVERTISER)
        .join(weekly_cadence(inputs.weekly_spend), ADVERTISER, "left")
        .join(
            geo_concentration(inputs.advertiser_geo_spend, region), ADVERTISER, "left"
        )
        .select(*FEATURE_COLUMNS)
    )


def build_features(
    inputs: FeatureInputs,
    region: Region = CALIFORNIA,
    quality: Observation | None = None,
) -> DataFrame:
    """Build one feature row per registered advertiser that has an ad in the region."""
    return build_features_with_nulls(inputs, region, quality).fillna(
        0, [*WEEKLY_MEASURES, *GEO_MEASURES]
    )


def build_features_by_region(
    inputs: FeatureInputs, regions: Sequence[Region]
) -> DataFrame:
    """Build features for multiple regions in one table, keyed by ``state_code`` and advertiser."""
    if len(regions) > MAX_COHORTS:
        raise ValueError(f"more than {MAX_COHORTS} regions")
    geo_df = with_spend(inputs.advertiser_geo_spend)
    region_aliases_df = create_local_df(
        geo_df.sparkSession,
        [(region.code, alias) for region in regions for alias in set(region)],
        f"{STATE} string, {SUBDIVISION} string",
    )
    region_spend_df = (
        geo_df.join(broadcast(region_aliases_df), SUBDIVISION)
        .groupBy(STATE, ADVERTISER)
        .agg(F.sum("spend").alias("region_spend"))
    )
    # Subdivisions have low cardinality, so use collect_set; a distinct count would shuffle every sum per subdivision.
    spread_measures = _GEO_SPREAD_MEASURES | {
        "num_states": f"bigint(size(collect_set({SUBDIVISION})))"
    }
    return (
        with_ad_measures(
            creatives.ads_by_region(inputs.creative_stats, regions), col(STATE)
        )
        .groupBy(STATE, ADVERTISER)
        .agg(*_agg_columns(AD_MEASURES))
        .join(region_spend_df, [STATE, ADVERTISER], "left")
        .join(advertiser_totals(inputs.advertiser_stats), ADVERTISER)
        .join(weekly_cadence(inputs.weekly_spend), ADVERTISER, "left")
        .join(
            geo_df.groupBy(ADVERTISER).agg(*_agg_columns(spread_measures)),
            ADVERTISER,
            "left",
        )
        .transform(_with_region_share)
        .select(STATE, *FEATURE_COLUMNS)
        .fillna(0, [*WEEKLY_MEASURES, *GEO_MEASURES])
    )
