"""Per-ad metrics and filters for ads that target a region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, when

from adstrata.functions import ads as ad
from adstrata.functions import text
from adstrata.functions.numeric import to_indicator, null_to_zero, ratio_or_zero
from adstrata.functions.vectors import nested_literal
from adstrata.schema import ADVERTISER, CALIFORNIA, STATE, Region

GEO_TARGETING_COLUMN = "geo_targeting_included"


def region_ads(ads: DataFrame, region: Region = CALIFORNIA) -> DataFrame:
    """Return ads whose included geo targets contain the region name, ignoring case."""
    return ads.where(text.contains_ignore_case(col(GEO_TARGETING_COLUMN), region.name))


def filter_attributed(df: DataFrame) -> DataFrame:
    """Return rows with a non-null advertiser."""
    return df.where(col(ADVERTISER).isNotNull())


def ads_by_region(ads: DataFrame, regions: Sequence[Region]) -> DataFrame:
    """Explode ads into one row per targeted region, identified by ``state_code``, in a single scan."""
    region_records = [
        {"code": code, "name": name.encode().lower().decode()} for code, name in regions
    ]
    region_array = nested_literal(
        region_records, "array<struct<code:string,name:string>>"
    )
    matched_regions = F.filter(
        region_array, lambda region: col("folded_places").contains(region["name"])
    )
    lowercased_df = ads.withColumn(
        "folded_places", text.ascii_lower(col(GEO_TARGETING_COLUMN))
    )
    return lowercased_df.withColumn(STATE, explode(matched_regions["code"])).drop(
        "folded_places"
    )


def with_cost_metrics(ads: DataFrame) -> DataFrame:
    """Add duration, estimated spend and impressions, and cost per impression. Unparseable values default to 0."""
    min_spend, max_spend = (
        null_to_zero(col(f"spend_range_{bound}_usd").cast("double"))
        for bound in ("min", "max")
    )
    parsed_df = ads.withColumns(
        {
            "duration_days": text.to_number(col("num_of_days")),
            "spend_midpoint_usd": (min_spend + max_spend) / 2,
            "impressions_midpoint": ad.impressions_midpoint(col("impressions")),
        }
    )
    return parsed_df.withColumns(
        {
            "duration_days": null_to_zero(
                text.truncate_to_bigint(col("duration_days"))
            ),
            "impressions_readable": isnotnull("impressions_midpoint"),
            "impressions_midpoint": null_to_zero("impressions_midpoint"),
            "cost_per_impression": ratio_or_zero(
                col("spend_midpoint_usd"), col("impressions_midpoint")
            ),
        }
    )


def with_audience_targeting(ads: DataFrame) -> DataFrame:
    """Add age and gender targeting flags, and each age group's share of the listed brackets, excluding 'unknown'."""
    ages = col("age_targeting")
    genders = col("gender_targeting")
    known_age_count = text.list_length(ages) - text.count_items(ages, [ad.UNKNOWN_AGE])
    parsed_df = ads.withColumns(
        {
            "known_ages": when(ad.is_targeted(ages), known_age_count),
            "has_female": text.has_item(genders, "Female"),
            "has_male": text.has_item(genders, "Male"),
        }
    )
    age_shares = {
        f"pct_target_{group}": ratio_or_zero(
            text.count_items(ages, brackets), col("known_ages")
        )
        for group, brackets in ad.AGE_GROUPS.items()
    }
    return parsed_df.withColumns(
        {
            "age_targeted": to_indicator(ad.is_targeted(ages)),
            **age_shares,
            "gender_targeted": to_indicator(ad.is_targeted(genders)),
            "female_only": to_indicator(expr("has_female AND NOT has_male")),
            "male_only": to_indicator(expr("has_male AND NOT has_female")),
        }
    ).drop("known_ages", "has_female", "has_male")


def with_geo_targeting(ads: DataFrame, state_code: Column) -> DataFrame:
    """Add counts of the included geo targets and of the distinct districts targeted in the given state."""
    geo_targets = col(GEO_TARGETING_COLUMN)
    return ads.withColumns(
        {
            "geo_targets": ad.geo_target_count(geo_targets),
            "ca_districts": ad.count_districts(geo_targets, state_code),
        }
    )
