"""Agreement metrics for two segmentations.

The contingency table and the adjusted Rand index are computed in Spark and scale to any number of labels.
One-to-one label matching runs on the driver, on a cost matrix of candidate labels whose size is checked before
it is allocated.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from math import comb
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, grouping_id, zeroifnull

from adstrata.functions.vectors import map_lookup
from adstrata.operators.ranking import with_positions
from adstrata.runtime import collect_bounded, materialize

MAX_MATCHED_LABELS = 1_000

# Agreement level for an adjusted Rand index above each threshold, and the fallback level.
AGREEMENT_LEVELS = {0.7: "STRONG", 0.4: "MODERATE"}
WEAK_AGREEMENT = "WEAK"


def _overlap_counts(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    return (
        df.dropna(subset=[first_col, second_col]).groupBy(first_col, second_col).count()
    )


def contingency_table(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return the row ``count`` for every combination of observed first and second labels, including zeros.

    Cells are generated from a range and joined to their labels, so the work is distributed by output size.
    """
    counts = materialize(_overlap_counts(df, first_col, second_col))
    first_labels, second_labels = (
        with_positions(counts.select(name).distinct(), [name])
        for name in (first_col, second_col)
    )
    width = second_labels.count()
    cells = df.sparkSession.range(first_labels.count() * width).selectExpr(
        f"id DIV {width} AS y", f"id % {width} AS x"
    )
    grid = cells.join(first_labels.selectExpr(first_col, "position y"), "y").join(
        second_labels.selectExpr(second_col, "position x"), "x"
    )
    return grid.join(counts, [first_col, second_col], "left").select(
        first_col, second_col, zeroifnull("count").alias("count")
    )


class PairCounts(NamedTuple):
    """Counts of rows with both labels, and of row pairs that share the first label, the second, and both."""

    rows: int
    first: int
    second: int
    both: int

    @classmethod
    def of(cls, df: DataFrame, first_col: str, second_col: str) -> PairCounts:
        """Count pairs using decimals, since a few billion rows would overflow a 64-bit pair count."""
        size = F.sum("count").cast("decimal(19, 0)").alias("size")
        groups = (
            _overlap_counts(df, first_col, second_col)
            .cube(first_col, second_col)
            .agg(grouping_id().alias("kind"), size)
        )
        totals = (
            groups.groupBy("kind")
            .agg(F.sum("size"), expr("sum(size * (size - 1))"))
            .collect()
        )
        if not totals:
            return cls(0, 0, 0, 0)
        by_both, by_first, by_second, _ = (
            int(ordered_pairs) // 2 for _, _, ordered_pairs in sorted(totals)
        )
        return cls(int(totals[0][1]), by_first, by_second, by_both)

    def adjusted_rand(self) -> float:
        """Return the adjusted Rand index, using exact integer arithmetic until the final division."""
        num_rows, first, second, both = self
        if first == second == both:
            return 1.0
        num_pairs = comb(num_rows, 2)
        return (
            2
            * (both * num_pairs - first * second)
            / ((first + second) * num_pairs - 2 * first * second)
        )

    def verdict(self) -> str:
        """Return the agreement level for the adjusted Rand index."""
        ari = self.adjusted_rand()
        return next(
            (level for threshold, level in AGREEMENT_LEVELS.items() if ari > threshold),
            WEAK_AGREEMENT,
        )


@dataclass(frozen=True)
class LabelOverlaps:
    """Row counts for each observed (first, second) label pair, used for label matching."""

    counts: dict[tuple[int, int], int]

    @classmethod
    def count(cls, df: DataFrame, first_col: str, second_col: str) -> LabelOverlaps:
        """Count rows per label pair, ignoring rows where either label is missing."""
        pairs = collect_bounded(
            _overlap_counts(df, first_col, second_col),
            MAX_MATCHED_LABELS**2,
            "label pairs to match",
        )
        return cls({(a, b): n for a, b, n in pairs})

    @cached_property
    def partners(self) -> dict[int, int]:
        """The one-to-one mapping from second labels to first labels that maximizes total overlap.

        Ties are broken lexicographically: lower second labels get lower first labels, and unmatched sorts last.
        """
        first_labels = _candidate_labels(self.counts)
        second_labels = _candidate_labels(
            {(b, a): n for (a, b), n in self.counts.items()}
        )
        size = max(len(first_labels), len(second_labels))
        if size > MAX_MATCHED_LABELS:
            raise ValueError(f"more than {MAX_MATCHED_LABELS} labels to match")
        costs = np.zeros((size, size), np.int64)
        for row, second in enumerate(second_labels):
            costs[row, : len(first_labels)] = [
                -self.counts.get((first, second), 0) for first in first_labels
            ]
        matches = zip(
            second_labels, _lexicographic_matching(*_min_cost_matching(costs))
        )
        return {
            second: first_labels[column]
            for second, column in matches
            if column < len(first_labels)
        }

    def agreement(self) -> float | None:
        """Return the fraction of rows whose two labels are matched to each other."""
        matched_count = sum(
            self.counts.get((a, b), 0) for b, a in self.partners.items()
        )
        return matched_count / sum(self.counts.values()) if self.counts else None

    def aligned(self, second_col: str) -> Column:
        """Map each row's second label to its matched first label, or null if unmatched."""
        return map_lookup(self.partners, second_col, "int")


def _candidate_labels(counts: Mapping[tuple[int, int], int]) -> list[int]:
    """Return the first labels that can appear in the matching, in ascending order.

    With m second labels, each always has one of its top m first labels available. Among first labels with zero
    overlap, the lowest are preferred.
    """
    top_k = len({b for _, b in counts})
    ranked_pairs = sorted(counts, key=lambda pair: (pair[1], -counts[pair], pair[0]))
    top_labels = (
        a
        for _, pairs in groupby(ranked_pairs, itemgetter(1))
        for a, _ in islice(pairs, top_k)
    )
    return sorted({*top_labels, *sorted({a for a, _ in counts})[:top_k]})


def _min_cost_matching(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's column in a minimum-cost matching, and a mask of the tight edges.

    Every minimum-cost matching uses only tight edges. Rows are added one at a time along their shortest
    augmenting path (the Hungarian algorithm).
    """
    size = len(costs)
    row_potentials, column_potentials = np.zeros((2, size), np.int64)
    row_to_column, column_to_row = np.full((2, size), -1)
    for new_row in range(size):
        distances = costs[new_row] - column_potentials
        predecessors = np.full(size, new_row)
        visited = np.zeros(size, bool)
        while True:
            unvisited = np.flatnonzero(~visited)
            column = unvisited[
                (2 * distances[unvisited] + (column_to_row[unvisited] >= 0)).argmin()
            ]
            if (matched_row := column_to_row[column]) < 0:
                break
            visited[column] = True
            new_distances = (
                distances[column]
                + costs[matched_row]
                - row_potentials[matched_row]
                - column_potentials
            )
            predecessors[new_distances < distances] = matched_row
            distances = np.minimum(distances, new_distances)
        deltas = distances[column] - distances[visited]
        row_potentials[new_row] = distances[column]
        row_potentials[column_to_row[visited]] += deltas
        column_potentials[visited] -= deltas
        while column >= 0:
            row = column_to_row[column] = predecessors[column]
            row_to_column[row], column = column, row_to_column[row]
    return row_to_column, costs == row_potentials[:, None] + column_potentials


def _lexicographic_matching(
    row_to_column: np.ndarray, tight_edges: np.ndarray
) -> np.ndarray:
    """Return the lexicographically smallest matching on tight edges, reassigning later rows along alternating paths."""
    row_to_column = row_to_column.copy()
    for row in range(len(row_to_column)):
        reassignments, unvisited, reachable_columns = (
            {},
            np.arange(len(row_to_column)) > row,
            [row_to_column[row]],
        )
        for column in reachable_columns:
            adjacent_rows = np.flatnonzero(unvisited & tight_edges[:, column])
            unvisited[adjacent_rows] = False
            reassignments.update(
                (row_to_column[other_row], (other_row, column))
                for other_row in adjacent_rows
            )
            reachable_columns.extend(row_to_column[adjacent_rows])
        assigned_column = row_to_column[row] = min(
            column for column in reachable_columns if tight_edges[row, column]
        )
        while assigned_column in reassignments:
            other_row, assigned_column = reassignments[assigned_column]
            row_to_column[other_row] = assigned_column
    return row_to_column
