"""Compute segment centroids, renumber segments and assign rows to the nearest centroid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, try_element_at

from adstrata.functions import arrays
from adstrata.functions.vectors import distance, map_lookup
from adstrata.runtime import collect_bounded, run_in_parallel

# Segments are meant to be human-interpretable, so a label column with higher cardinality is treated as an error.
MAX_SEGMENTS = 50_000

Centres = Mapping[str, Mapping[int, Sequence[float]]]


class Segment(NamedTuple):
    """A segment's row count, centroid and sum of squared distances to the centroid."""

    size: int
    centre: list[float]
    scatter: float


def stack_labels(
    df: DataFrame, label_cols: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot the label columns into ``labelling`` (the column name) and ``segment``, dropping null labels."""
    stack_args = ", ".join(f"'{name}', int(`{name}`)" for name in label_cols)
    stacked_df = df.selectExpr(
        *keep_cols, f"stack({len(label_cols)}, {stack_args}) AS (labelling, segment)"
    )
    return stacked_df.where("segment IS NOT NULL")


def measure_segments(
    df: DataFrame, label_cols: Sequence[str], num_features: int
) -> dict[str, dict[str, dict[int, Segment]]]:
    """Compute segment statistics in one pass, keyed by label column, cohort and segment id."""
    stats_df = (
        stack_labels(df, label_cols, "cohort", "vec")
        .selectExpr("labelling", "cohort", "segment", "posexplode(vec)")
        .groupBy("labelling", "cohort", "segment", "pos")
        .agg(*map(expr, ("count(*)", "avg(col)", "var_pop(col)")))
    )
    segments = {name: {} for name in label_cols}
    for feature_stats in batched(
        sorted(collect_bounded(stats_df, MAX_SEGMENTS * num_features, "segment means")),
        num_features,
    ):
        name, cohort, segment_id, _, size, *_ = feature_stats[0]
        centre, variances = zip(*(row[-2:] for row in feature_stats))
        segments[name].setdefault(cohort, {})[segment_id] = Segment(
            size, list(centre), size * sum(variances)
        )
    return segments


def centres_of(segments: Mapping[str, Mapping[int, Segment]]) -> Centres:
    """Extract the centroids of each cohort's segments."""
    return {
        cohort: {n: segment.centre for n, segment in cohort_segments.items()}
        for cohort, cohort_segments in segments.items()
    }


def nearest_segment(centres: Centres) -> Column:
    """Return the segment in the row's cohort whose centroid is nearest to ``vec``; ties go to the lowest id."""
    sorted_centres = {
        cohort: sorted(cohort_centres.items())
        for cohort, cohort_centres in centres.items()
    }

    @arrow_udf("int")
    def nearest(cohorts: pa.Array, vectors: pa.Array) -> pa.Array:
        segment_ids = np.zeros(len(cohorts), np.int32)
        null_mask = np.ones(len(cohorts), bool)
        batch = pa.record_batch(
            {"cohort": cohorts, "vec": vectors, "row": np.arange(len(cohorts))}
        )
        for cohort, rows in arrays.split_batch_by(batch, "cohort"):
            if cohort in sorted_centres:
                points, indices = arrays.to_matrix(rows["vec"]), rows["row"].to_numpy()
                nearest_idx = np.argmin(
                    [
                        arrays.squared_norms(points - centre)
                        for _, centre in sorted_centres[cohort]
                    ],
                    axis=0,
                )
                segment_ids[indices], null_mask[indices] = (
                    np.array([n for n, _ in sorted_centres[cohort]])[nearest_idx],
                    False,
                )
        return pa.array(segment_ids, mask=null_mask)

    return nearest("cohort", "vec")


def centre_distance(centres: Centres, segment_col: str) -> Column:
    """Return the distance from a row's ``vec`` to the centroid for its cohort and ``segment_col``."""
    cohort_centres = map_lookup(centres, "cohort", "map<string,array<double>>")
    return distance(
        "vec", try_element_at(cohort_centres, col(segment_col).cast("string"))
    )


def number_segments(
    df: DataFrame, label_col: str, num_features: int
) -> tuple[DataFrame, dict[str, dict[int, Segment]]]:
    """Renumber a label column from 0 by descending size, then minimum id, and compute its segment statistics."""
    min_ids_df = df.groupBy("cohort", label_col).agg(F.min("id"))
    segment_stats, min_ids = run_in_parallel(
        df.sparkSession,
        lambda: measure_segments(df, [label_col], num_features)[label_col],
        lambda: {
            row[:2]: row[2]
            for row in collect_bounded(min_ids_df, MAX_SEGMENTS, "segments")
        },
    )
    label_mapping, segments = {}, {}
    for cohort, stats in segment_stats.items():
        order = [
            old
            for *_, old in sorted(
                (-stats[old].size, min_ids[cohort, old], old) for old in stats
            )
        ]
        label_mapping[cohort] = {old: new for new, old in enumerate(order)}
        segments[cohort] = {new: stats[old] for new, old in enumerate(order)}
    new_label = try_element_at(
        map_lookup(label_mapping, "cohort", "map<string,int>"),
        col(label_col).cast("string"),
    )
    return df.withColumn(label_col, new_label), segments
