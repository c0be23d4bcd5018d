"""The main pipeline: runs all five phases in order and can resume after an interruption."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adstrata.operators.dashboard import dashboard_view
from adstrata.operators.features import FEATURE_COLUMNS, FeatureInputs
from adstrata.operators.points import TOLERANCE
from adstrata.plans import phases, refresh
from adstrata.plans.load import load_export
from adstrata.plans.models import SegmentModel
from adstrata.plans.settings import (
    FEATURE_TABLE,
    FEATURES_CSV,
    LOAD_REPORT,
    LOADED_TABLES,
    NEIGHBOURHOODS_TABLE,
    RUN_SUMMARY,
    RunSettings,
)
from adstrata.plans.workspace import Workspace
from adstrata.runtime import run_in_parallel, create_local_df
from adstrata.sources import files
from adstrata.sources.store import TableStore

log = logging.getLogger(__name__)

# Phases in execution order, mapped to the settings that their results depend on.
_SETTINGS_BY_PHASE = {
    "features": ("region",),
    "outliers": ("density", "rules"),
    "kmeans": ("selection", "forest", "exact"),
    "ward": ("ward_k", "forest", "exact"),
    "validation": ("exact",),
}
PHASES = tuple(_SETTINGS_BY_PHASE)

_SUMMARY_SCHEMA = (
    "advertisers bigint, outliers bigint, eps double, kmeans_k int, hier_k int, kmeans_silhouette double,"
    " hier_silhouette double, ari double, pct_agreement double"
)


class Run:
    """A pipeline run that reads a folder of loaded tables and writes to an output folder.

    Each phase keeps a completion record in ``phases/<name>.json``. The record is cleared before the phase starts,
    is written after its last output, and references the upstream phase's execution ID. A phase therefore counts
    as finished only if it completed with the current settings on the latest upstream result. The first phase is
    invalidated by a change to any file of its input tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_folder: str,
        output_folder: str,
        settings: RunSettings = RunSettings(),
    ):
        self.spark = spark
        self.tables = TableStore(spark, tables_folder)
        self.store = TableStore(spark, output_folder)
        self.settings = settings

    @classmethod
    def from_download(
        cls,
        spark: SparkSession,
        download_folder: str,
        output_folder: str,
        settings: RunSettings = RunSettings(),
    ) -> Run:
        """Load a downloaded report into the output folder, and run all phases on the loaded tables.

        Raises ``FileNotFoundError`` if any of the four feature sources is missing, since a stale table from an
        earlier download would otherwise be used.
        """
        run = cls(spark, f"{output_folder}/{LOADED_TABLES}", output_folder, settings)
        report_rows = load_export(spark, download_folder, run.tables.root).collect()
        load_reports = {row.source_name: row.asDict() for row in report_rows}
        files.write_json(spark, run.store.path(LOAD_REPORT), load_reports)
        log.info(
            "rows loaded: %s",
            {source: report["row_count"] for source, report in load_reports.items()},
        )
        if missing := [
            source
            for source in FeatureInputs._fields
            if load_reports[source]["status"] != "loaded"
        ]:
            raise FileNotFoundError(
                f"{download_folder} has no file of {', '.join(missing)}"
            )
        return run.start()

    def start(self, stop_after: str = PHASES[-1]) -> Run:
        """Run the phases from the beginning, ignoring any saved progress."""
        self.run_phase(PHASES[0])
        return self.resume(stop_after)

    def resume(self, stop_after: str = PHASES[-1]) -> Run:
        """Run the pending phases, up to and including ``stop_after``."""
        pending_phases = PHASES[len(self.finished()) : PHASES.index(stop_after) + 1]
        get_workspace = cache(
            partial(
                phases.workspace_of,
                self.store,
                self.settings,
                with_ward="ward" in pending_phases,
            )
        )
        for phase in pending_phases:
            self._execute(phase, self._steps(get_workspace)[phase])
        return self

    def finished(self) -> dict[str, dict[str, Any]]:
        """Return completion records, with reports and durations, stopping at the first incomplete or stale phase."""
        records = {}
        for phase in PHASES:
            record = self._record(phase)
            if not record or record["basis"] != self._basis(phase):
                break
            records[phase] = record
        return records

    def run_phase(self, phase: str) -> phases.Report:
        """Run a single phase on the stored data, overwriting its previous columns and files."""
        return self._execute(
            phase,
            self._steps(partial(phases.workspace_of, self.store, self.settings))[phase],
        )

    def apply_updates(self, updates_df: DataFrame) -> phases.Report:
        """Merge ad updates into the loaded tables and stored features; `resume` then reruns downstream phases."""

        def run_incremental_update() -> phases.Report:
            features_df = refresh.refresh_stored_features(
                self.tables, self.store, updates_df, self.settings.region
            )
            refresh.apply_ad_updates(self.tables, updates_df)
            files.write_csv(
                features_df.select(*FEATURE_COLUMNS), self.store.path(FEATURES_CSV)
            )
            return (
                features_df.selectExpr(
                    "count(*) AS advertisers", "count_if(touched) AS touched"
                )
                .first()
                .asDict()
            )

        if not self.finished():
            raise ValueError(
                f"{self.store.root} holds no features of these tables and this region"
            )
        return self._execute("features", run_incremental_update, changes_input=True)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Assign the rows of any feature table to segments using this run's saved K-Means model."""
        return SegmentModel.load(self.store).score(features_df)

    def neighbourhoods(self) -> DataFrame:
        """Return each advertiser's ``k_distance`` and ``reach`` from the outlier phase's neighbour search."""
        return self.store.read(NEIGHBOURHOODS_TABLE)

    def outliers_at(self, eps: float) -> DataFrame:
        """Return the advertisers that would be outliers at radius ``eps``, without repeating the neighbour search."""
        return self.neighbourhoods().where(col("reach") > eps + TOLERANCE)

    def dashboard(self) -> DataFrame:
        """Return the dashboard view of the stored feature table."""
        return dashboard_view(self.store.read(FEATURE_TABLE))

    def summary(self) -> DataFrame:
        """Return a single-row run summary; metrics of unfinished phases are null."""
        return create_local_df(
            self.spark,
            [tuple(_extract_key_metrics(self.finished()).values())],
            _SUMMARY_SCHEMA,
        )

    def _steps(
        self, get_workspace: Callable[[], Workspace]
    ) -> dict[str, Callable[[], phases.Report]]:
        return {
            "features": lambda: phases.run_feature_phase(
                self.tables, self.store, self.settings
            ),
            "outliers": lambda: phases.run_outlier_phase(self.store, self.settings),
            "kmeans": lambda: phases.kmeans_phase(
                self.store, self.settings, get_workspace()
            ),
            "ward": lambda: phases.run_ward_phase(
                self.store, self.settings, get_workspace()
            ),
            "validation": self._validate_and_export,
        }

    def _execute(
        self, phase: str, step: Callable[[], phases.Report], changes_input: bool = False
    ) -> phases.Report:
        """Run and record a phase. Lineage is captured first, so files that arrive mid-run count as a change."""
        start_time = time.perf_counter()
        lineage = self._basis(phase)
        files.write_json(self.spark, self._record_path(phase), {})
        report = step()
        seconds = time.perf_counter() - start_time
        lineage = self._basis(phase) if changes_input else lineage
        record = {
            "execution": uuid.uuid4().hex,
            "basis": lineage,
            "seconds": seconds,
            "report": report,
        }
        files.write_json(self.spark, self._record_path(phase), record)
        log.info("phase %s took %.1f s", phase, seconds)
        if phase == PHASES[-1]:
            self._publish_summary()
        return report

    def _publish_summary(self) -> None:
        records = self.finished()
        summary = {
            **_extract_key_metrics(records),
            "seconds": {phase: record["seconds"] for phase, record in records.items()},
        }
        files.write_json(self.spark, self.store.path(RUN_SUMMARY), summary)
        log.info("run finished: %s", summary)

    def _validate_and_export(self) -> phases.Report:
        records = self.finished()
        methods = {"kmeans": "kmeans", "ward": "hierarchical"}
        known_quality = {
            methods[phase]: records[phase]["report"]["quality"]
            for phase in methods
            if phase in records
        }
        metrics, _ = run_in_parallel(
            self.spark,
            lambda: phases.validate(
                self.store, self.settings, known_quality=known_quality
            ),
            lambda: phases.export_dashboard(self.store),
        )
        return metrics

    def _basis(self, phase: str) -> dict[str, Any]:
        """Return a phase's lineage: its settings, plus the input table fingerprints or the upstream execution ID."""
        phase_index = PHASES.index(phase)
        if phase_index:
            source = self._record(PHASES[phase_index - 1]).get("execution")
        else:
            source = [self.tables.fingerprint(table) for table in FeatureInputs._fields]
        return {
            "settings": {
                key: repr(getattr(self.settings, key))
                for key in _SETTINGS_BY_PHASE[phase]
            },
            "source": source,
        }

    def _record(self, phase: str) -> dict[str, Any]:
        return files.read_json(self.spark, self._record_path(phase)) or {}

    def _record_path(self, phase: str) -> str:
        return self.store.path(f"phases/{phase}.json")


def _extract_key_metrics(records: dict[str, dict[str, Any]]) -> dict[str, Any]:
    features, outliers, kmeans, ward, validation = (
        records.get(phase, {}).get("report", {}) for phase in PHASES
    )
    kmeans = kmeans.get("quality", {})
    ward = ward.get("quality", {})
    return {
        "advertisers": features.get("advertisers"),
        "outliers": outliers.get("outliers"),
        "eps": outliers.get("eps"),
        "kmeans_k": kmeans.get("k"),
        "hier_k": ward.get("k"),
        "kmeans_silhouette": kmeans.get("silhouette"),
        "hier_silhouette": ward.get("silhouette"),
        "ari": validation.get("ari"),
        "pct_agreement": validation.get("pct_agreement"),
    }
