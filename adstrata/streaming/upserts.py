"""Maintain the latest version of each ad from a feed with late and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adstrata.operators.updates import AD_ID, latest_versions
from adstrata.sources.store import Feed, TableStore
from adstrata.streaming.feeds import start_upsert_stream

LATEST_ADS = "latest_ad_versions"


def _merge_latest_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return latest_versions(batch.unionByName(stored))


def track_latest_ads(
    updates: Feed, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch by ``ad_id``, keeping the latest version regardless of arrival order."""
    return start_upsert_stream(
        updates, store, LATEST_ADS, AD_ID, every, _merge_latest_versions
    )
