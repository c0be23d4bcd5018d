"""Two-dimensional PCA projection for the scatter plots."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from adstrata.functions.vectors import nested_literal, dot
from adstrata.operators.points import DEFAULT_COHORT, TOLERANCE
from adstrata.operators.scaling import Scaler

COMPONENTS = 2


class Axis(NamedTuple):
    """A unit vector, oriented so that its largest loading is positive, and its explained variance ratio."""

    loadings: list[float]
    share: float


def principal_axes(df: DataFrame, scaler: Scaler) -> list[Axis]:
    """Return the first two principal components of the scaler's training rows, or none if they have no variance."""
    moments = scaler.moments.get(DEFAULT_COHORT)
    if moments is None or not any(moments.deviations):
        return []
    vectors_df = df.select(array_to_vector("vec").alias("features"))
    model = PCA(k=min(COMPONENTS, len(scaler.features)), inputCol="features").fit(
        vectors_df
    )
    axes = []
    for loadings, variance_ratio in zip(model.pc.toArray().T, model.explainedVariance):
        largest_idx = np.argmax(np.abs(loadings) >= np.abs(loadings).max() - TOLERANCE)
        oriented_loadings = np.where(
            moments.deviations, loadings * np.sign(loadings[largest_idx]), 0.0
        )
        axes.append(Axis(oriented_loadings.tolist(), float(variance_ratio)))
    return axes


def project(df: DataFrame, axes: list[Axis]) -> DataFrame:
    """Add ``pc1``, ``pc2`` and their explained variance ratios. Return no rows if ``axes`` is empty."""
    columns = {
        f"pc{n}{suffix}": lit(0.0)
        for n in range(1, COMPONENTS + 1)
        for suffix in ("", "_share")
    }
    for component, axis in enumerate(axes, 1):
        columns[f"pc{component}"] = dot(
            "vec", nested_literal(axis.loadings, "array<double>")
        )
        columns[f"pc{component}_share"] = lit(axis.share)
    return (df if axes else df.limit(0)).withColumns(columns)
