"""Definitions of the report table schemas, the model features and the target region."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ADVERTISER = "advertiser_id"
STATE = "state_code"


class Region(NamedTuple):
    """A state's code and full name. Ads use the name, while districts and spend rows may use the code."""

    code: str
    name: str


CALIFORNIA = Region("CA", "California")


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_AD_FIELDS = [
    *_string_fields(
        "ad_id",
        "ad_type",
        "regions",
        "advertiser_id",
        "advertiser_name",
        "date_range_start",
        "date_range_end",
        "num_of_days",
        "impressions",
        "age_targeting",
        "gender_targeting",
        "geo_targeting_included",
        "geo_targeting_excluded",
    ),
    StructField("spend_range_min_usd", LongType()),
    StructField("spend_range_max_usd", LongType()),
]

# Columns loaded from each of the six report sources. Numeric columns that are often malformed stay strings.
REPORT_SOURCES = {
    "advertiser_stats": StructType(
        _string_fields(
            "advertiser_id",
            "advertiser_name",
            "regions",
            "elections",
            "total_creatives",
            "spend_usd",
        )
    ),
    "creative_stats": StructType(_AD_FIELDS),
    "weekly_spend": StructType(
        _string_fields(
            "advertiser_id", "advertiser_name", "week_start_date", "spend_usd"
        )
    ),
    "geo_spend": StructType(
        _string_fields(
            "country",
            "country_subdivision_primary",
            "country_subdivision_secondary",
            "spend_usd",
        )
    ),
    "advertiser_geo_spend": StructType(
        _string_fields(
            "advertiser_id",
            "advertiser_name",
            "country",
            "country_subdivision_primary",
            "spend_usd",
        )
    ),
    "last_updated": StructType(_string_fields("report_data_updated_time_pt")),
}

# Schemas of all input tables: the report sources plus the related feeds and lookup tables.
INPUT_TABLES = {
    **REPORT_SOURCES,
    "export_files": StructType(
        [StructField("file_id", LongType()), *_string_fields("source_name", "csv_text")]
    ),
    "creative_updates": StructType(
        [
            StructField("update_id", LongType()),
            StructField("reported_at", TimestampNTZType()),
            *_AD_FIELDS,
        ]
    ),
    "advertiser_labels": StructType(
        [
            *_string_fields(ADVERTISER),
            StructField("segment_a", IntegerType()),
            StructField("segment_b", IntegerType()),
        ]
    ),
    "state_codes": StructType(_string_fields(STATE, "state_name")),
}

# The 20 model features, in vector order, mapped to the display names used in segment names.
READABLE_NAMES = {
    "total_spend": "total spend",
    "ca_ad_count": "number of CA ads",
    "avg_cpi": "cost per impression",
    "avg_ad_duration": "ad run length",
    "pct_video": "video ad share",
    "pct_text": "text ad share",
    "pct_image": "image ad share",
    "pct_age_targeted": "age targeting rate",
    "pct_gender_targeted": "gender targeting rate",
    "avg_geo_targets": "geographic breadth",
    "spend_consistency": "spending burstiness",
    "pct_spend_in_peak_week": "peak-week spend share",
    "pct_spend_ca": "CA spend share",
    "geo_hhi": "geographic concentration",
    "avg_pct_target_young": "youth targeting (18-34)",
    "avg_pct_target_middle": "middle-age targeting (35-54)",
    "avg_pct_target_older": "older-age targeting (55+)",
    "pct_female_only": "female-only targeting",
    "pct_male_only": "male-only targeting",
    "has_district_targeting": "district-level targeting",
}
MODEL_FEATURES = tuple(READABLE_NAMES)

# Heavy-tailed features, transformed with ln(1 + |x|) before modelling.
LOG_TRANSFORMED_FEATURES = ("total_spend", "ca_ad_count", "avg_cpi")


def select_model_features(columns: Iterable[str]) -> tuple[str, ...]:
    """Return the model features present in ``columns``, in vector order."""
    available_columns = set(columns)
    return tuple(feature for feature in MODEL_FEATURES if feature in available_columns)


def readable_name(feature: str, region: Region = CALIFORNIA) -> str:
    """Return a feature's display name, substituting the given region's code."""
    return READABLE_NAMES.get(feature, feature).replace(CALIFORNIA.code, region.code)
