"""Incremental jobs between full runs: apply ad updates and refresh the affected features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from adstrata.operators.features import FeatureInputs
from adstrata.operators.updates import AD_ID, AdMerge, rebuild_features
from adstrata.plans.settings import FEATURE_TABLE
from adstrata.schema import CALIFORNIA, Region
from adstrata.sources.store import TableStore

AD_TABLE = "creative_stats"


def apply_ad_updates(
    tables: TableStore, updates_df: DataFrame, target: TableStore | None = None
) -> DataFrame:
    """Upsert updates into the loaded ad table, or into a shallow clone of it in ``target``.

    Only the winning versions and the positions of the replaced rows are written, and the previous table version
    stays current until both writes finish. The loaded table also retains the replaced rows, so that its change feed
    need not scan for them, unless the update is so large that selecting full rows would shuffle the whole table.
    """
    merge = AdMerge(updates_df)
    keep_replaced = target is None and merge.updated.is_small
    return (target or tables).update(
        AD_TABLE,
        lambda df: merge.updated.keep(_ensure_ad_id_column(df)),
        merge.winners,
        tables,
        keep_replaced=keep_replaced,
    )


def refresh_stored_features(
    tables: TableStore,
    run: TableStore,
    updates_df: DataFrame,
    region: Region = CALIFORNIA,
) -> DataFrame:
    """Upsert or delete the stored feature rows of the advertisers affected by the updates.

    Returns the table with the affected rows flagged as ``touched``. Columns from downstream phases are null in
    those rows and unchanged in all others. Call this before `apply_ad_updates`, after which the advertisers of the
    replaced ads can no longer be identified. Both functions are safe to rerun.
    """
    merge = AdMerge(updates_df)
    inputs = FeatureInputs.read(tables)
    ads_df = _ensure_ad_id_column(tables.read(AD_TABLE))
    affected_keys = merge.touched_advertisers(ads_df)
    rebuilt_df = rebuild_features(
        inputs._replace(creative_stats=merge.merged(ads_df)), affected_keys, region
    )
    features_df = run.update(FEATURE_TABLE, affected_keys.keep, lambda _: rebuilt_df)
    unchanged_df = affected_keys.drop(features_df).withColumn("touched", lit(False))
    return unchanged_df.unionByName(
        affected_keys.keep(features_df).withColumn("touched", lit(True))
    )


def _ensure_ad_id_column(ads_df: DataFrame) -> DataFrame:
    """Add a null ad ID column if the export did not include one."""
    return (
        ads_df
        if AD_ID in ads_df.columns
        else ads_df.withColumn(AD_ID, lit(None).cast("string"))
    )
