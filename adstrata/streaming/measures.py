"""Incrementally maintained advertiser and weekly metrics.

Runs the batch aggregations as stateful streams: Spark keeps one fixed-size state row per key and emits
the keys updated by each micro-batch. There is no watermark, because arbitrarily late rows must be counted.
A stream rebuilds its table when restarted after its input was updated or reloaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from adstrata.functions.text import week_start
from adstrata.operators import features
from adstrata.operators.creatives import region_ads
from adstrata.operators.joins import KeySet
from adstrata.schema import ADVERTISER, CALIFORNIA, Region
from adstrata.sources.store import Feed, TableStore
from adstrata.streaming.feeds import start_upsert_stream

CREATIVE_ROLLUP = "creative_rollup"
WEEKLY_CADENCE = "weekly_cadence"
REGION_WEEKLY_SPEND = "region_weekly_spend"


def track_creative_rollup(
    ads: Feed, store: TableStore, region: Region = CALIFORNIA, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts per-advertiser metrics for ads in the region."""
    rollup = ads.transform(features.creative_rollup, region)
    return start_upsert_stream(rollup, store, CREATIVE_ROLLUP, ADVERTISER, every)


def track_weekly_cadence(
    weekly: Feed, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each advertiser's burstiness and peak-week share."""
    cadence = weekly.transform(features.weekly_cadence)
    return start_upsert_stream(cadence, store, WEEKLY_CADENCE, ADVERTISER, every)


def track_region_weekly_spend(
    weekly: Feed,
    ads: DataFrame,
    store: TableStore,
    region: Region = CALIFORNIA,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts total weekly spend for the region's advertisers in the static ``ads`` table."""
    totals_df = (
        KeySet.of(region_ads(ads, region), ADVERTISER)
        .keep(features.with_spend(weekly.rows))
        .groupBy(week_start(col("week_start_date")).alias("week_start"))
        .agg(count("*").alias("report_rows"), F.sum("spend").alias("spend_usd"))
    )
    return start_upsert_stream(
        weekly._replace(rows=totals_df), store, REGION_WEEKLY_SPEND, "week_start", every
    )
