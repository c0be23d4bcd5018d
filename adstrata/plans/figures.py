"""Export the plot data of a finished run as tables that any plotting tool can read."""

from __future__ import annotations

from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_element_at

from adstrata.functions.vectors import map_lookup
from adstrata.operators import (
    archetypes,
    forest,
    outliers,
    projection,
    segmentation,
    validity,
)
from adstrata.operators.centroids import stack_labels
from adstrata.operators.dashboard import OUTLIER_CLUSTER
from adstrata.operators.density import KDistances
from adstrata.operators.points import cohort_column
from adstrata.operators.scaling import Scaler
from adstrata.operators.segmentation import IS_CLEAN
from adstrata.plans.phases import METHOD_COLUMNS
from adstrata.plans.run import PHASES, Run
from adstrata.plans.settings import FEATURE_TABLE
from adstrata.runtime import run_in_parallel, create_local_df
from adstrata.schema import ADVERTISER, readable_name
from adstrata.sources.store import TableStore

_RUN_FIGURES = (
    "k_distance_curve",
    "outlier_scatter",
    "outlier_reasons",
    "k_selection",
    "dendrogram",
    "method_comparison",
)
_CLUSTER_FIGURES = ("cluster_scatter", "cluster_heatmap", "cluster_labels")
FIGURES = _RUN_FIGURES + _CLUSTER_FIGURES

_LABEL_COLUMNS = list(METHOD_COLUMNS.values())
_LABELS_SCHEMA = (
    "method string, kind string, position int, label string, members bigint"
)
_COMPARISON_METRIC_TYPES = {
    "k": "int",
    "silhouette": "double",
    "calinski_harabasz": "double",
    "davies_bouldin": "double",
    "degenerate": "boolean",
}


class _ClusterPlotData(NamedTuple):
    """Shared inputs for the cluster plots. Segments, names and rankings are keyed by label column."""

    rows: DataFrame
    features: tuple[str, ...]
    segments: validity.Labellings
    names: dict[str, dict[int, str]]
    rankings: dict[str, forest.Ranking]
    axes: list[projection.Axis]

    @classmethod
    def of(cls, features_df: DataFrame) -> _ClusterPlotData:
        scaler = Scaler.fit(features_df, on=IS_CLEAN)
        scaled_df = scaler.vectorize(features_df)
        inliers_df = scaled_df.where(IS_CLEAN)
        segments = validity.measure_labellings(inliers_df, _LABEL_COLUMNS, scaler.width)

        def collect_archetype_names(label_col: str) -> dict[int, str]:
            return dict(
                inliers_df.select(label_col, f"{_get_method_name(label_col)}_archetype")
                .distinct()
                .collect()
            )

        results = run_in_parallel(
            features_df.sparkSession,
            lambda: {
                label_col: collect_archetype_names(label_col) for label_col in segments
            },
            lambda: forest.overall_importance(inliers_df, segments, scaler.features),
            lambda: projection.principal_axes(inliers_df, scaler),
        )
        return cls(scaled_df, scaler.features, segments, *results)

    def named(self, plot_df: DataFrame) -> DataFrame:
        """Add an ``archetype`` column, looked up by ``labelling`` and ``segment``."""
        names = map_lookup(self.names, "labelling", "map<string,string>")
        return plot_df.withColumn(
            "archetype", try_element_at(names, col("segment").cast("string"))
        )


def _get_method_name(label_col: str) -> str:
    return label_col.removesuffix("_cluster")


class Figures:
    """Builds the plot tables for a run, with one method per plot.

    The cluster scatter and heatmap cover both clustering methods, distinguished by the ``labelling`` column.
    """

    def __init__(self, run: Run):
        self.run = run
        self.reports = {
            name: record["report"] for name, record in run.finished().items()
        }
        if len(self.reports) < len(PHASES):
            raise ValueError(f"the run in {run.store.root} is not finished")
        self.table = run.store.read(FEATURE_TABLE)

    def store_all(self) -> dict[str, DataFrame]:
        """Write every figure's table to the run's ``figures`` folder, overwriting earlier output."""
        figure_store = TableStore(self.run.spark, self.run.store.path("figures"))

        def write_cluster_figures() -> dict[str, DataFrame]:
            return {
                name: figure_store.replace(name, getattr(self, name)())
                for name in _CLUSTER_FIGURES
            }

        builders = {name: getattr(self, name) for name in _RUN_FIGURES}
        run_tables, cluster_tables = run_in_parallel(
            self.run.spark,
            lambda: figure_store.replace_all(builders),
            write_cluster_figures,
        )
        return run_tables | cluster_tables

    @cached_property
    def _clusters(self) -> _ClusterPlotData:
        return _ClusterPlotData.of(self.table)

    def k_distance_curve(self) -> DataFrame:
        """Return the k-distances in descending order, with the elbow and the selected radius (``eps``)."""
        neighbourhoods_df = self.run.neighbourhoods()
        eps = lit(self.reports["outliers"]["eps"]).cast("double")
        distances_df = neighbourhoods_df.select(
            cohort_column(neighbourhoods_df),
            col("k_distance").alias("value"),
            lit(1).alias("weight"),
        )
        return KDistances(distances_df).curve().drop("cohort").withColumn("eps", eps)

    def outlier_scatter(self) -> DataFrame:
        """Project all advertisers onto the first two principal components of the full dataset."""
        scaler = Scaler.fit(self.table)
        scaled_df = scaler.vectorize(self.table)
        projected_df = projection.project(
            scaled_df, projection.principal_axes(scaled_df, scaler)
        )
        return projected_df.select(
            ADVERTISER, "is_outlier", "pc1", "pc2", "pc1_share", "pc2_share"
        )

    def outlier_reasons(self) -> DataFrame:
        """Count outliers by reason."""
        return outliers.reason_counts(self.table)

    def k_selection(self) -> DataFrame:
        """Return the score and its components for each candidate k."""
        rows = [
            segmentation.Candidate(**candidate)
            for candidate in self.reports["kmeans"]["candidates"]
        ]
        return create_local_df(self.run.spark, rows, segmentation.CANDIDATE_SCHEMA)

    def cluster_scatter(self) -> DataFrame:
        """Project all advertisers onto the inliers' first two principal components, with segments and archetypes."""
        projected_df = projection.project(self._clusters.rows, self._clusters.axes)
        plot_columns = (
            ADVERTISER,
            "is_outlier",
            "pc1",
            "pc2",
            "pc1_share",
            "pc2_share",
        )
        return self._clusters.named(
            stack_labels(projected_df, _LABEL_COLUMNS, *plot_columns)
        )

    def cluster_heatmap(self) -> DataFrame:
        """Return each segment's archetype and ratio to the average for its method's ten most important features."""
        plot_data = self._clusters

        def build_heatmap(label_col: str) -> DataFrame:
            ranking = plot_data.rankings.get(label_col, [])
            heatmap_df = archetypes.heatmap(
                plot_data.rows.where(IS_CLEAN), label_col, ranking, plot_data.features
            )
            return heatmap_df.select(lit(label_col).alias("labelling"), "*")

        display_name = map_lookup(
            {name: self._readable(name) for name in plot_data.features},
            "feature",
            "string",
        )
        return plot_data.named(
            reduce(DataFrame.unionByName, map(build_heatmap, _LABEL_COLUMNS))
        ).withColumn("readable", display_name)

    def cluster_labels(self) -> DataFrame:
        """Return display labels for the scatter plot's legend and axes and the heatmap's rows and columns."""
        plot_data = self._clusters
        outlier_count = self.reports["outliers"]["outliers"]
        rows = []
        for label_col, segments in plot_data.segments.items():
            titles = {
                segment_id: f"C{segment_id}: {name}"
                for segment_id, name in plot_data.names[label_col].items()
            }
            top_features = plot_data.rankings[label_col][: archetypes.HEATMAP_FEATURES]
            legend = [
                (segment_id, titles[segment_id], segment.size)
                for segment_id, segment in segments.items()
            ]
            legend += (
                [(OUTLIER_CLUSTER, "Outliers", outlier_count)] if outlier_count else []
            )
            labels = [
                *(
                    ("legend", segment_id, f"{title} (n={size})", size)
                    for segment_id, title, size in legend
                ),
                *(
                    ("axis", n, f"PC{n} ({100 * axis.share:.1f}%)", None)
                    for n, axis in enumerate(plot_data.axes, 1)
                ),
                *(
                    ("heatmap_row", segment_id, title, None)
                    for segment_id, title in sorted(titles.items())
                ),
                *(
                    ("heatmap_column", n, self._readable(name), None)
                    for n, (name, _) in enumerate(top_features, 1)
                ),
            ]
            rows += [(_get_method_name(label_col), *label) for label in labels]
        return create_local_df(self.run.spark, rows, _LABELS_SCHEMA)

    def _readable(self, feature: str) -> str:
        return readable_name(feature, self.run.settings.region)

    def dendrogram(self) -> DataFrame:
        """Return the top of the Ward hierarchy and its cut height."""
        return create_local_df(
            self.run.spark,
            self.reports["ward"]["dendrogram"],
            segmentation.DENDROGRAM_SCHEMA,
        )

    def method_comparison(self) -> DataFrame:
        """Return clustering quality metrics for K-Means and Ward, one row per method."""
        metrics = self.reports["validation"]
        rows = [
            (method, *(metrics[method].get(name) for name in _COMPARISON_METRIC_TYPES))
            for method in METHOD_COLUMNS
        ]
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {
                "method": "string",
                **_COMPARISON_METRIC_TYPES,
            }.items()
        )
        return create_local_df(self.run.spark, rows, schema)
