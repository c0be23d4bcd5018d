"""Features, outliers and segments for all states in one job, with each state modelled independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adstrata.functions.vectors import map_lookup
from adstrata.operators import segmentation
from adstrata.operators.features import FeatureInputs, build_features_by_region
from adstrata.operators.outliers import flag_outliers
from adstrata.operators.points import MAX_COHORTS
from adstrata.plans.settings import RunSettings
from adstrata.runtime import collect_bounded
from adstrata.schema import ADVERTISER, STATE, Region
from adstrata.sources.store import TableStore

STATE_FEATURES = "features_by_state"
STATE_OUTLIERS = "outliers_by_state"
STATE_SEGMENTS = "segments_by_state"


def read_regions(tables: TableStore) -> list[Region]:
    """Return the states available as target regions for a run."""
    return sorted(
        Region(*row)
        for row in collect_bounded(tables.input("state_codes"), MAX_COHORTS, "states")
    )


def build_state_features(tables: TableStore, run: TableStore) -> DataFrame:
    """Rebuild and overwrite the feature table for all states."""
    return run.replace(
        STATE_FEATURES,
        build_features_by_region(FeatureInputs.read(tables), read_regions(tables)),
    )


def flag_state_outliers(
    run: TableStore, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Store the state features with outlier flags, reasons and the per-state ``eps``."""
    result = flag_outliers(run.read(STATE_FEATURES), settings.density, settings.rules)
    return run.replace(STATE_OUTLIERS, result.flagged)


def segment_states(run: TableStore, settings: RunSettings = RunSettings()) -> DataFrame:
    """Store the per-state k and K-Means segments; both are null for states with too few advertisers."""
    flagged_df = run.read(STATE_OUTLIERS)
    space = segmentation.InlierSpace.of(flagged_df)
    k_by_state = segmentation.choose_ks(
        space.points, settings.selection, settings.exact
    )
    base_columns = [STATE, ADVERTISER, "is_outlier"]
    space = space._replace(rows=space.rows.select(*base_columns, "cohort", "id", "vec"))
    segmented_df = segmentation.kmeans_segments(
        space, k_by_state, settings.selection
    ).rows.select(
        *base_columns,
        map_lookup(k_by_state, STATE, "int").alias("k"),
        col("segment").alias("kmeans_cluster"),
    )
    unscaled_df = flagged_df.where(~col(STATE).isin(list(space.scaler.moments))).select(
        *base_columns
    )
    return run.replace(
        STATE_SEGMENTS, segmented_df.unionByName(unscaled_df, allowMissingColumns=True)
    )
