"""Build the dashboard table, including its clustering agreement and display columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from adstrata.functions.numeric import to_indicator
from adstrata.functions.text import strip
from adstrata.operators.agreement import LabelOverlaps
from adstrata.schema import ADVERTISER, MODEL_FEATURES

# Dashboard display values for outliers.
OUTLIER_CLUSTER = -1
OUTLIER_PREFIX = "Outlier: "
DEFAULT_OUTLIER_REASON = "unusual metrics"

DASHBOARD_COLUMNS = (
    ADVERTISER,
    "advertiser_name",
    *MODEL_FEATURES,
    "is_outlier",
    "outlier_reasons",
    "kmeans_cluster",
    "kmeans_archetype",
    "kmeans_nearest_centroid",
    "hier_cluster",
    "hier_archetype",
    "hier_nearest_centroid",
    "methods_agree",
    "display_cluster",
    "display_archetype",
)


def _with_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"{sql} AS {name}"
            for name, sql in defaults.items()
            if name not in df.columns
        ),
    )


def with_default_flags(df: DataFrame) -> DataFrame:
    """Treat rows with a missing or null outlier flag as non-outliers."""
    flagged_df = _with_defaults(df, {"is_outlier": "0", "outlier_reasons": "''"})
    return flagged_df.fillna({"is_outlier": 0})


def with_agreement(
    df: DataFrame, left_col: str = "kmeans_cluster", right_col: str = "hier_cluster"
) -> DataFrame:
    """Add ``methods_agree``: 0 for a non-outlier whose two labels differ after alignment, otherwise 1."""
    if left_col not in df.columns or right_col not in df.columns:
        return df.withColumn("methods_agree", lit(1))
    is_comparable = expr(
        f"is_outlier = 0 AND {left_col} IS NOT NULL AND {right_col} IS NOT NULL"
    )
    aligned_label = LabelOverlaps.count(
        df.where(is_comparable), left_col, right_col
    ).aligned(right_col)
    return df.withColumn(
        "methods_agree", to_indicator(~is_comparable | (aligned_label == col(left_col)))
    )


def with_display_columns(df: DataFrame) -> DataFrame:
    """Add the dashboard's default display columns, and prefix the archetype names of outliers.

    Any existing prefix is stripped first, so the transformation is idempotent.
    """
    is_outlier = col("is_outlier") == 1
    archetype_updates = {}
    for column in {"kmeans_archetype", "hier_archetype"}.intersection(df.columns):
        unprefixed = regexp_replace(column, rf"\A{OUTLIER_PREFIX}", "")
        prefixed = concat(lit(OUTLIER_PREFIX), coalesce(unprefixed, lit("")))
        archetype_updates[column] = when(is_outlier, prefixed).when(
            unprefixed != "", unprefixed
        )
    first_reason = strip(
        substring_index(
            coalesce("outlier_reasons", lit(DEFAULT_OUTLIER_REASON)), ";", 1
        )
    )
    cluster, archetype = (
        col(c) if c in df.columns else None
        for c in ("kmeans_cluster", "kmeans_archetype")
    )
    return df.withColumns(archetype_updates).withColumns(
        {
            "display_cluster": when(is_outlier, OUTLIER_CLUSTER).otherwise(cluster),
            "display_archetype": when(
                is_outlier, concat(lit(OUTLIER_PREFIX), first_reason)
            ).otherwise(archetype),
        }
    )


def dashboard_view(df: DataFrame) -> DataFrame:
    """Select the `DASHBOARD_COLUMNS` present in the DataFrame, in order."""
    return df.select(*(name for name in DASHBOARD_COLUMNS if name in df.columns))
