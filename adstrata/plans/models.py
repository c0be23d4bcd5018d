"""Save and load a run's fitted models, and use them to score new feature rows."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from adstrata.functions.vectors import map_lookup
from adstrata.operators.centroids import (
    Centres,
    centre_distance,
    centres_of,
    measure_segments,
    nearest_segment,
)
from adstrata.operators.scaling import Scaler
from adstrata.schema import ADVERTISER
from adstrata.sources import files
from adstrata.sources.store import TableStore

SCALER_DOCUMENT = "models/scaler.json"
SEGMENTS_DOCUMENT = "models/segments.json"


def _read_model_document(store: TableStore, name: str) -> dict:
    document = files.read_json(store.spark, store.path(name))
    if document is None:
        raise FileNotFoundError(store.path(name))
    return document


def _with_int_keys(mapping: Mapping[str, object]) -> dict:
    return {int(key): value for key, value in mapping.items()}


def save_scaler(store: TableStore, scaler: Scaler) -> None:
    """Save a fitted scaler as JSON so it can be applied to new data."""
    files.write_json(store.spark, store.path(SCALER_DOCUMENT), scaler.to_document())


def load_scaler(store: TableStore) -> Scaler:
    """Load the scaler written by `save_scaler`."""
    return Scaler.from_document(_read_model_document(store, SCALER_DOCUMENT))


class SegmentModel(NamedTuple):
    """A nearest-centroid model that assigns feature rows to segments using a scaler, centres and segment names."""

    scaler: Scaler
    centres: Centres
    names: Mapping[int, str]

    @classmethod
    def fit(cls, features_df: DataFrame, label_col: str) -> SegmentModel:
        """Fit the scaler and segment centres on rows with a non-null label. Segment names are left empty."""
        labelled_df = features_df.dropna(subset=label_col)
        scaler = Scaler.fit(labelled_df, reusable=True)
        segments = measure_segments(
            scaler.vectorize(labelled_df), [label_col], scaler.width
        )[label_col]
        return cls(scaler, centres_of(segments), {})

    def save(self, store: TableStore) -> None:
        """Save the model as a single JSON document so its components stay consistent."""
        document = {
            "scaler": self.scaler.to_document(),
            "centres": self.centres,
            "names": self.names,
        }
        files.write_json(store.spark, store.path(SEGMENTS_DOCUMENT), document)

    @classmethod
    def load(cls, store: TableStore) -> SegmentModel:
        """Load the model written by `save`. After a K-Means phase, this is the model from that phase."""
        document = _read_model_document(store, SEGMENTS_DOCUMENT)
        centres = {
            cohort: _with_int_keys(cohort_centres)
            for cohort, cohort_centres in document["centres"].items()
        }
        return cls(
            Scaler.from_document(document["scaler"]),
            centres,
            _with_int_keys(document["names"]),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each advertiser's nearest ``segment``, along with its ``archetype`` and ``centre_distance``."""
        assigned_df = self.scaler.vectorize(features_df).withColumn(
            "segment", nearest_segment(self.centres)
        )
        return assigned_df.select(
            ADVERTISER,
            "segment",
            map_lookup(self.names, "segment", "string").alias("archetype"),
            centre_distance(self.centres, "segment").alias("centre_distance"),
        )
