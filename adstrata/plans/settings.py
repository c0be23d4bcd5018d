"""Run configuration, output table names and export paths."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from adstrata.operators.density import DensitySettings
from adstrata.operators.forest import SEGMENT_FOREST, ForestSettings
from adstrata.operators.outliers import DEFAULT_RULES, Rule
from adstrata.operators.segmentation import SelectionSettings
from adstrata.schema import CALIFORNIA, Region

LOADED_TABLES = "tables"
LOAD_REPORT = "exports/load_report.json"
FEATURE_TABLE = "advertiser_features"
NEIGHBOURHOODS_TABLE = "advertiser_neighbourhoods"
FEATURES_CSV = "exports/advertiser_features.csv"
OUTLIERS_CSV = "exports/outlier_advertisers.csv"
DASHBOARD_CSV = "exports/dashboard.csv"
KMEANS_SUMMARY = "exports/kmeans_cluster_summary.json"
WARD_SUMMARY = "exports/hierarchical_cluster_summary.json"
VALIDATION_METRICS = "exports/validation_metrics.json"
RUN_SUMMARY = "exports/run_summary.json"


@dataclass(frozen=True)
class RunSettings:
    """Parameters for all five phases.

    ``ward_k`` overrides the k that Ward inherits from K-Means. If ``exact`` is false, silhouettes are estimated
    and Ward starts from micro-clusters, which makes both linear in the number of advertisers.
    """

    region: Region = CALIFORNIA
    density: DensitySettings = DensitySettings()
    rules: Sequence[Rule] = DEFAULT_RULES
    selection: SelectionSettings = SelectionSettings()
    forest: ForestSettings = SEGMENT_FOREST
    ward_k: int | None = None
    exact: bool = True
