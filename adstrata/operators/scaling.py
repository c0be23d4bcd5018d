"""Feature scaling: median imputation, log transformation of heavy-tailed features, and standardisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from adstrata.functions.vectors import map_lookup
from adstrata.operators.points import MAX_COHORTS, cohort_column
from adstrata.operators.ranking import percentiles, value_distribution
from adstrata.runtime import collect_bounded
from adstrata.schema import ADVERTISER, LOG_TRANSFORMED_FEATURES, select_model_features

# Features with a standard deviation below this threshold are treated as constant and only centred.
MIN_DEVIATION = 1e-12

Medians = dict[str, list[float]]


class Moments(NamedTuple):
    """A cohort's row count and the mean and population standard deviation of each feature."""

    count: int
    means: list[float]
    deviations: list[float]


def _raw_feature_sql(feature: str) -> str:
    return f"nanvl(double(`{feature}`), NULL)"


def _log_transform_sql(feature: str) -> str:
    return (
        f"log1p(abs({_raw_feature_sql(feature)}))"
        if feature in LOG_TRANSFORMED_FEATURES
        else _raw_feature_sql(feature)
    )


def _unpivot(
    df: DataFrame, feature_exprs: Sequence[str], *extra_exprs: str
) -> DataFrame:
    explode_sql = f"posexplode(cast(array({', '.join(feature_exprs)}) AS array<double>)) AS (feature_no, value)"
    return df.select(cohort_column(df), *map(expr, (*extra_exprs, explode_sql)))


def feature_percentiles(
    df: DataFrame, features: Sequence[str], percents: Sequence[float]
) -> dict[str, dict[tuple[str, float], float]]:
    """Compute exact percentiles per cohort, keyed by feature and percent. Missing values are ignored."""
    group_cols = ["cohort", "feature_no"]
    percentiles_df = percentiles(
        value_distribution(
            _unpivot(df, [*map(_raw_feature_sql, features)]), group_cols
        ),
        group_cols,
        percents,
    )
    result = {}
    for row in collect_bounded(
        percentiles_df, MAX_COHORTS * len(features) * len(percents), "percentiles"
    ):
        result.setdefault(row.cohort, {})[
            features[row.feature_no], row.percent
        ] = row.value
    return result


def feature_medians(df: DataFrame, features: Sequence[str]) -> Medians:
    """Compute exact medians per cohort, in feature order. Features with no values default to 0."""
    return {
        cohort: [cohort_percentiles.get((feature, 50), 0.0) for feature in features]
        for cohort, cohort_percentiles in feature_percentiles(
            df, features, [50]
        ).items()
    }


def _cohort_feature_struct(
    values: Mapping[str, Sequence[float]], features: Sequence[str], cohort: Column
) -> Column:
    """Look up a cohort's feature values as a struct; field access generates much less code than array lookups."""
    fields_by_cohort = {
        key: dict(zip(features, cohort_values)) for key, cohort_values in values.items()
    }
    return map_lookup(
        fields_by_cohort,
        cohort,
        f"struct<{','.join(f'`{name}`:double' for name in features)}>",
    )


def impute(df: DataFrame, features: Sequence[str], medians: Medians) -> DataFrame:
    """Replace missing feature values with their cohort's medians."""
    imputed_cols = {
        name: expr(f"coalesce({_raw_feature_sql(name)}, _median.`{name}`, 0)")
        for name in features
    }
    with_medians = df.withColumn(
        "_median", _cohort_feature_struct(medians, features, cohort_column(df))
    )
    return with_medians.withColumns(imputed_cols).drop("_median")


def _moments(
    df: DataFrame, features: Sequence[str], on: str
) -> dict[str, Moments] | None:
    """Compute moments of rows matching ``on`` in one pass. Return ``None`` if any input row has a missing value."""
    summary = (
        _unpivot(df, [*map(_log_transform_sql, features)], f"({on}) AS fitted")
        .groupBy("cohort", "feature_no")
        .agg(
            expr("count_if(value IS NULL) AS gaps"),
            expr("count_if(fitted) AS size"),
            expr("avg(value) FILTER (WHERE fitted) AS mean"),
            expr("stddev_pop(value) FILTER (WHERE fitted) AS deviation"),
            expr("min(value) FILTER (WHERE fitted) AS least"),
        )
    )
    moments = {}
    for row in sorted(
        collect_bounded(summary, MAX_COHORTS * len(features), "scaler parameters")
    ):
        if row.gaps:
            return None
        if row.size:
            stats = moments.setdefault(row.cohort, Moments(row.size, [], []))
            # The mean of a constant feature can have rounding error, so use the minimum to centre it at exactly 0.
            stats.means.append(row.mean if row.deviation else row.least)
            stats.deviations.append(
                row.deviation if row.deviation >= MIN_DEVIATION else 0.0
            )
    return moments


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling parameters for each cohort.

    MLlib's ``StandardScaler`` divides by the sample standard deviation and its ``Imputer`` approximates the median;
    this class uses the population standard deviation and the exact median.
    """

    features: tuple[str, ...]
    moments: dict[str, Moments]
    medians: Medians | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] | None = None,
        *,
        on: str = "true",
        reusable: bool = False,
    ) -> Scaler:
        """Fit on rows matching the SQL predicate ``on``, defaulting to the model features present in ``df``.

        Medians require a sort, so they are only computed if ``df`` has missing values or ``reusable`` is set.
        A reusable scaler can be applied to other data that may have missing values.
        """
        features = tuple(features or select_model_features(df.columns))
        if not features:
            raise ValueError("the table has no model feature")
        moments = _moments(df, features, on)
        if moments is not None and not reusable:
            return cls(features, moments)
        medians = feature_medians(df.where(on), features)
        if moments is None:
            moments = _moments(impute(df, features, medians), features, on)
        return cls(features, moments, medians)

    def with_medians(self, training_df: DataFrame) -> Scaler:
        """Return a scaler that can impute missing values, computing medians from its training data if needed."""
        return (
            self
            if self.medians is not None
            else replace(self, medians=feature_medians(training_df, self.features))
        )

    @property
    def width(self) -> int:
        """The length of a scaled vector."""
        return len(self.features)

    def vectorize(self, df: DataFrame, id_col: str = ADVERTISER) -> DataFrame:
        """Add ``cohort``, ``id`` and the scaled ``vec``. Cohorts with no training rows are dropped."""
        if self.medians is not None:
            df = impute(df, self.features, self.medians)
        cohort = cohort_column(df)
        means = {key: stats.means for key, stats in self.moments.items()}
        factors = {
            key: [1 / (stddev or 1) for stddev in stats.deviations]
            for key, stats in self.moments.items()
        }
        parameters = (
            _cohort_feature_struct(means, self.features, cohort).alias("_mean"),
            _cohort_feature_struct(factors, self.features, cohort).alias("_factor"),
        )
        scaled_sql = ", ".join(
            f"({_log_transform_sql(name)} - _mean.`{name}`) * _factor.`{name}`"
            for name in self.features
        )
        return (
            df.select("*", cohort, *parameters)
            .where("_mean IS NOT NULL")
            .selectExpr(
                "* EXCEPT (_mean, _factor)",
                f"`{id_col}` AS id",
                f"array({scaled_sql}) AS vec",
            )
        )

    def unpack(self, vector_col: str = "vec") -> list[str]:
        """Return SQL expressions that expand a vector into one column per feature."""
        return [
            f"{vector_col}[{i}] AS `{name}`" for i, name in enumerate(self.features)
        ]

    def to_document(self) -> dict[str, Any]:
        """Return the parameters as a JSON-serialisable dict."""
        moments = {cohort: stats._asdict() for cohort, stats in self.moments.items()}
        return {
            "features": list(self.features),
            "moments": moments,
            "medians": self.medians,
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Scaler:
        """Deserialise a scaler from the output of `to_document`."""
        moments = {
            cohort: Moments(**stats) for cohort, stats in document["moments"].items()
        }
        return cls(tuple(document["features"]), moments, document["medians"])
