"""Exact ranks and percentiles without a single-task bottleneck.

An unpartitioned window, or the ``percentile`` aggregate, holds all values in a single task. This module
range-partitions rows into slices instead. Only a group's per-slice totals are shuffled to one task, and each
slice is ranked independently from its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id, struct

from adstrata.functions.vectors import nested_literal
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.runtime import materialize, store_with_observed_metric

ROWS_PER_SLICE = 50_000


def with_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add ``position``, the cumulative weight of preceding rows in the group, and the group's ``total`` weight.

    ``by`` lists the grouping columns; groups may be any size, and null keys form their own group. ``weight`` is an
    integer SQL expression. Rows are counted first and only range-partitioned if they exceed `ROWS_PER_SLICE`.
    """
    weight_sum = expr(f"sum({weight})")
    slice_window = Window.partitionBy("slice", *by)
    df, row_count = store_with_observed_metric(
        df.withColumn("slice", lit(0)), "count(*)"
    )
    if row_count <= ROWS_PER_SLICE:
        sliced_df = df.withColumns(
            {"slice_start": lit(0), "total": weight_sum.over(slice_window)}
        )
    else:
        sliced_df = _with_range_slices(df, order, by, weight_sum)
    running_sum = weight_sum.over(
        slice_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.withColumn(
        "position", expr(f"slice_start - {weight}") + running_sum
    ).drop("slice", "slice_start")


def _with_range_slices(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str], weight_sum: Column
) -> DataFrame:
    """Add ``slice``, ``slice_start`` and ``total``. Range bounds are sampled, so the slices are materialized."""
    sliced_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("slice", spark_partition_id())
    )
    sizes_df = sliced_df.groupBy("slice", *by).agg(weight_sum.alias("slice_size"))
    group_window = Window.partitionBy(*by)
    size_sum = F.sum("slice_size")
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct("slice", *by).alias("slice_key")
    offset = size_sum.over(group_window.orderBy("slice")) - col("slice_size")
    offsets_df = sizes_df.select(
        join_key,
        offset.alias("slice_start"),
        size_sum.over(group_window).alias("total"),
    )
    return (
        sliced_df.select("*", join_key)
        .join(prepare_unsized_lookup(offsets_df), "slice_key")
        .drop("slice_key")
    )


def value_distribution(
    df: DataFrame, by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return each distinct non-null ``value`` per group, with its ``weight``, ascending position and group total."""
    counts_df = (
        df.where("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(expr(f"sum({weight}) AS weight"))
    )
    return with_positions(counts_df, ["value"], by, "weight")


def percentiles(
    distribution_df: DataFrame, by: Sequence[str], percents: Sequence[float]
) -> DataFrame:
    """Return the linearly interpolated ``value`` at each ``percent`` for each group of a `value_distribution`."""
    percents_array = nested_literal(sorted(set(percents)), "array<double>")
    return (
        distribution_df.withColumn("percent", explode(percents_array))
        .withColumn("target", expr("(total - 1) * percent / 100"))
        .where("position <= ceil(target) AND position + weight > floor(target)")
        .groupBy(*by, "percent")
        .agg(
            expr(
                "min(value) + (max(value) - min(value)) * max(target - floor(target)) AS value"
            )
        )
    )
