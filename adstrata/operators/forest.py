"""Feature importance for segments, computed with MLlib random forests."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from adstrata.functions.vectors import map_lookup
from adstrata.operators.validity import Labellings
from adstrata.runtime import run_in_parallel, materialize

ROWS_PER_TASK = 16_384
MAX_TASKS = 4_096

Ranking = list[tuple[str, float]]


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``groves`` is the number of equal-sized subforests trained in parallel."""

    trees: int
    depth: int
    groves: int = 1
    bins: int = 64
    seed: int = 42


OVERALL_FOREST = ForestSettings(trees=200, depth=6, groves=4)
SEGMENT_FOREST = ForestSettings(trees=100, depth=4)


class _TrainingTarget(NamedTuple):
    """The target for one forest. ``label`` is a class index in ``[0, classes)``, or null to exclude the row."""

    label: Column
    classes: int


class _SubforestModel(RandomForestClassificationModel):
    """Loads ``trees`` lazily. The base model eagerly wraps every tree in Python, which is slower than a small fit."""

    trees = property(RandomForestClassificationModel.trees.func)


class _SubforestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _SubforestModel:
        return _SubforestModel(java_model)


def overall_importance(
    df: DataFrame,
    labellings: Labellings,
    features: Sequence[str],
    settings: ForestSettings = OVERALL_FOREST,
) -> dict[str, Ranking]:
    """Rank features by importance for each labelling, using a multiclass forest over its segments."""
    targets = {
        name: _TrainingTarget(
            map_lookup({label: i for i, label in enumerate(segments)}, name, "int"),
            len(segments),
        )
        for name, segments in labellings.items()
    }
    return _rank_features(df, labellings, targets, features, settings)


def segment_importance(
    df: DataFrame,
    labellings: Labellings,
    features: Sequence[str],
    settings: ForestSettings = SEGMENT_FOREST,
) -> dict[tuple[str, int], Ranking]:
    """Rank features by importance for each segment, using a one-vs-rest forest."""
    targets = {
        (name, n): _TrainingTarget(col(name) == n, 2)
        for name, segments in labellings.items()
        for n in segments
    }
    return _rank_features(df, labellings, targets, features, settings)


def _rank_features(
    df: DataFrame,
    labellings: Labellings,
    targets: Mapping,
    features: Sequence[str],
    settings: ForestSettings,
) -> dict:
    """Rank features by descending importance for each target, breaking ties by feature order."""
    if not targets:
        return {}
    training_df = _build_training_set(df, labellings)
    jobs = [
        partial(_fit_subforest, training_df, target, settings, subforest_idx)
        for target in targets.values()
        for subforest_idx in range(settings.groves)
    ]
    importances = np.reshape(
        run_in_parallel(df.sparkSession, *jobs),
        (len(targets), settings.groves, len(features)),
    )
    return {
        key: sorted(
            zip(features, (totals / (totals.sum() or 1)).tolist()),
            key=lambda pair: -pair[1],
        )
        for key, totals in zip(targets, importances.sum(axis=1))
    }


def _build_training_set(df: DataFrame, labellings: Labellings) -> DataFrame:
    """Partition and sort the training rows deterministically, since MLlib seeds its sampling per partition.

    Casting to single precision keeps rounding noise in the features from moving the bin edges.
    """
    row_count = max(
        sum(segment.size for segment in segments.values())
        for segments in labellings.values()
    )
    vectors_df = df.select(
        "id",
        *labellings,
        array_to_vector(col("vec").cast("array<float>")).alias("features"),
    )
    partitioned_df = vectors_df.repartition(
        min(MAX_TASKS, math.ceil(row_count / ROWS_PER_TASK)), "id"
    )
    return materialize(partitioned_df.sortWithinPartitions("id").drop("id"))


def _fit_subforest(
    training: DataFrame, target: _TrainingTarget, settings: ForestSettings, number: int
) -> list[float]:
    # Declare the number of classes so that MLlib does not need an extra pass to infer it.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(2, target.classes)}
    }
    labelled_df = training.select(
        "features", target.label.cast("double").alias("label", metadata=label_metadata)
    )
    classifier = _SubforestClassifier(
        numTrees=math.ceil(settings.trees / settings.groves),
        maxDepth=settings.depth,
        maxBins=settings.bins,
        featureSubsetStrategy="sqrt",
        seed=settings.seed + number * MAX_TASKS,
    )
    return list(
        classifier.fit(
            labelled_df.where("label IS NOT NULL")
        ).featureImportances.toArray()
    )
