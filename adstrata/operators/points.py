"""Advertisers as points in feature space.

The geometric operators share one schema: ``cohort``, ``id`` and ``vec``. A cohort is a group of rows that
is processed independently, such as one state's advertisers, so the same job can handle one region or all
of them. Models are stored per cohort, so the number of cohorts is checked against a limit.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from adstrata.functions.vectors import map_lookup, stable_uniform
from adstrata.operators.joins import prepare_lookup
from adstrata.runtime import collect_bounded, materialize
from adstrata.schema import STATE

DEFAULT_COHORT = ""
MAX_COHORTS = 1_000

# Distances within this tolerance are treated as equal, so rounding error cannot decide ties or boundary cases.
TOLERANCE = 1e-9

# Rows are duplicates if their vectors match to 11 decimal places; summation order causes far smaller differences.
# They are matched on a 128-bit hash, which sorts and joins several times faster than the vector.
_VECTOR_HASHES = {
    f"place_{seed}": f"xxhash64({seed}, transform(vec, x -> rint(x * 1e11)))"
    for seed in (1, 2)
}
_SQUARED_LENGTH = "aggregate(vec, 0D, (total, x) -> total + x * x)"


def _with_vector_hashes(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{hash_expr} AS {name}" for name, hash_expr in _VECTOR_HASHES.items())
    )


def cohort_column(df: DataFrame) -> Column:
    """Return a feature table's cohort column: the state if present, otherwise a single default cohort."""
    return (col(STATE) if STATE in df.columns else lit(DEFAULT_COHORT)).alias("cohort")


class CohortSize(NamedTuple):
    """A cohort's distinct point count, source row count and sum of squared norms over those rows."""

    points: int
    rows: int
    energy: float


@dataclass(frozen=True)
class Points:
    """Deduplicated points (``cohort``, ``id``, ``weight``, ``vec``) and their source rows.

    Duplicates are merged into one weighted row identified by their smallest id. A duplicate group of any size
    is therefore a single row in every distance computation, and identical rows always get identical results.
    """

    frame: DataFrame
    rows: DataFrame
    sizes: dict[str, CohortSize]
    width: int
    copy_groups: int

    @classmethod
    def of(cls, source_df: DataFrame) -> Points:
        """Deduplicate (``cohort``, ``id``, ``vec``) rows into weighted points. Ids must be unique per cohort."""
        distinct_df = (
            _with_vector_hashes(source_df)
            .groupBy(*_VECTOR_HASHES, "cohort")
            .agg(
                expr("min(id) AS id"),
                expr("count(*) AS weight"),
                expr("min_by(vec, id) AS vec"),
            )
        )
        return cls.weighted(distinct_df.drop(*_VECTOR_HASHES), source_df)

    @classmethod
    def weighted(
        cls, points_df: DataFrame, source_df: DataFrame | None = None
    ) -> Points:
        """Wrap distinct, weighted points. If ``source_df`` is omitted, the points are also the source rows."""
        materialized_df = materialize(points_df)
        size_exprs = ("count(*)", "sum(weight)", f"sum(weight * {_SQUARED_LENGTH})")
        stats_df = materialized_df.groupBy("cohort").agg(
            struct(*map(expr, size_exprs)).alias("size"),
            expr("max(size(vec)) AS width"),
            expr("count_if(weight > 1) AS copy_groups"),
        )
        cohort_stats = sorted(collect_bounded(stats_df, MAX_COHORTS, "cohorts"))
        return cls(
            materialized_df,
            materialized_df if source_df is None else source_df,
            sizes={row.cohort: CohortSize(*row.size) for row in cohort_stats},
            width=max((row.width for row in cohort_stats), default=1),
            copy_groups=sum(row.copy_groups for row in cohort_stats),
        )

    @property
    def counts(self) -> dict[str, int]:
        """The number of distinct points in each cohort."""
        return {cohort: size.points for cohort, size in self.sizes.items()}

    @property
    def total(self) -> int:
        """The number of distinct points across all cohorts."""
        return sum(self.counts.values())

    def only(self, cohorts: Iterable[str]) -> Points:
        """Filter the points to the given cohorts."""
        sizes = {cohort: self.sizes[cohort] for cohort in cohorts}
        if sizes == self.sizes:
            return self
        in_cohorts = col("cohort").isin(list(sizes))
        return replace(
            self,
            frame=self.frame.where(in_cohorts),
            rows=self.rows.where(in_cohorts),
            sizes=sizes,
        )

    def members(self, only_copies: bool = False) -> DataFrame:
        """Return the source rows, optionally only duplicated ones, with their distinct point's id as ``point``."""
        dupes_df = _with_vector_hashes(self.frame.where("weight > 1")).selectExpr(
            *_VECTOR_HASHES, "cohort", "id AS point"
        )
        joined_df = _with_vector_hashes(self.rows).join(
            prepare_lookup(dupes_df, self.copy_groups),
            [*_VECTOR_HASHES, "cohort"],
            "inner" if only_copies else "left",
        )
        return joined_df.selectExpr(
            f"* EXCEPT (point, {', '.join(_VECTOR_HASHES)})",
            "coalesce(point, id) AS point",
        )

    def spread(self, results_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join per-point results, keyed by ``cohort`` and ``id``, back to the source rows."""
        lookup_df = prepare_lookup(
            results_df.withColumnRenamed("id", "point"), self.total
        )
        return self.members().join(lookup_df, ["cohort", "point"], how)

    def coreset(self, size: int, seed: int) -> DataFrame:
        """Sample up to about ``size`` points per cohort for model initialization, reweighted to represent all rows.

        Points with high weights or far from the origin are more likely to be sampled, so that small, distant
        clusters are not missed (the lightweight coresets of Bachem, Lucic and Krause, 2018).
        """
        coefficients = {
            cohort: [size / 3 / total if total else 0.0 for total in totals]
            for cohort, totals in self.sizes.items()
        }
        probability_expr = f"least(1, share[0] + weight * (share[1] + share[2] * {_SQUARED_LENGTH})) AS chance"
        return (
            self.frame.withColumn(
                "share", map_lookup(coefficients, "cohort", "array<double>")
            )
            .selectExpr("*", probability_expr)
            .where(stable_uniform("id", seed) < col("chance"))
            .selectExpr("cohort", "id", "weight / chance AS weight", "vec")
        )
