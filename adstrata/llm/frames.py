"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.runtime import store_with_observed_metric, get_task_slots, write_aside
from adstrata.sources import files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_REPARTITION_BYTES_PER_TASK = (1 << 19, 1 << 25)
_DRAW_STEPS = 1 << 40
# Relative standard error for approx_count_distinct.
_SKETCH_ERROR = 0.05


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning small tables with few files to avoid idle cores."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    slots, (min_bytes, max_bytes) = get_task_slots(df), _REPARTITION_BYTES_PER_TASK
    if (
        len(df.inputFiles()) < slots
        and 2 * min_bytes
        <= (size_bytes := files.get_size_bytes(spark, path))
        <= slots * max_bytes
    ):
        return df.repartition(min(slots, size_bytes // min_bytes))
    return df


def text_or_empty(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(lit(seed), *columns), lit(_DRAW_STEPS)) / _DRAW_STEPS


def unused_column_name(df: DataFrame) -> str:
    """Return a name that is not a prefix of any existing column name."""
    name = "_own"
    while any(column.lower().startswith(name) for column in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_name = unused_column_name(df)
    with_struct = df.withColumn(temp_name, struct)
    return with_struct.withColumns(
        {
            field: col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def left_join_results(
    df: DataFrame, results: DataFrame, /, **join_keys: Column
) -> DataFrame:
    """Add the non-key columns of ``results`` to ``df`` with a null-safe left join.

    Each keyword maps a key column of ``results`` to an expression over ``df``. ``results`` must be unique on the keys.
    """
    prefix = unused_column_name(df)
    left_keys = {f"{prefix}key_{name}": value for name, value in join_keys.items()}
    prefixed_results = results.toDF(*(prefix + name for name in results.columns))
    join_conditions = [
        col(f"{prefix}key_{name}").eqNullSafe(col(prefix + name)) for name in join_keys
    ]
    joined = df.withColumns(left_keys).join(prefixed_results, join_conditions, "left")
    result_columns = {
        name: col(prefix + name) for name in results.columns if name not in join_keys
    }
    return joined.withColumns(result_columns).drop(
        *left_keys, *prefixed_results.columns
    )


def _oversample_size(target_size: float) -> float:
    """Return an expected sample size large enough that a random sample almost never falls below ``target_size``."""
    return target_size + 4 * math.sqrt(target_size)


def bounded_sample(df: DataFrame, limit: int) -> pa.Table:
    """Collect a training sample of at most ``limit`` rows from an already deduplicated DataFrame.

    Selects the rows with the lowest ``draw`` (see `uniform_draw`). The input is counted and prefiltered, so that
    tasks send little more than the sample itself.
    """
    return (
        df.where(col("draw") * df.count() < _oversample_size(limit))
        .orderBy("draw")
        .limit(limit)
        .toArrow()
    )


def proportional_sample(df: DataFrame, limit: int, seed: int) -> pa.Table:
    """Collect at most ``limit`` rows, sampling duplicates in proportion to their frequency.

    Duplicates of a row get evenly spaced draws, so they are not included or excluded as a group.
    """
    row_counts = df.selectExpr("struct(*) AS row").groupBy("row").count()
    stored_counts, total_rows = store_with_observed_metric(
        row_counts, "sum(count)", write_aside
    )
    fraction = min(1.0, _oversample_size(limit) / max(total_rows, 1))
    copies = stored_counts.withColumn(
        "copy", explode(sequence(lit(0), ceil(col("count") * fraction) - 1))
    )
    candidates = copies.select(
        "row", ((col("copy") + uniform_draw(seed, "row")) / col("count")).alias("draw")
    )
    return (
        candidates.where(col("draw") < fraction)
        .orderBy("draw", "row")
        .limit(limit)
        .select("row.*")
        .toArrow()
    )


def stratified_sample(df: DataFrame, limit: int, stratum: str) -> pa.Table:
    """Collect at most ``limit`` distinct rows, allocated equally across the non-null strata.

    Duplicate rows count once. Each stratum contributes the rows with the lowest ``draw``, up to its quota.
    Strata are omitted, smallest first, only if there are more of them than ``limit``.
    """
    distinct_count = approx_count_distinct("draw", _SKETCH_ERROR).alias("different")
    stratum_sizes = prepare_unsized_lookup(
        df.dropna(subset=stratum).groupBy(stratum).agg(distinct_count)
    )
    quota = max(1, limit // max(stratum_sizes.count(), 1))
    oversampled_quota = _oversample_size(max(quota, 16)) * (1 + 5 * _SKETCH_ERROR)
    candidates = (
        df.join(stratum_sizes, stratum)
        .where(col("draw") * col("different") < oversampled_quota)
        .distinct()
    )
    ranked = candidates.withColumn(
        "place",
        row_number().over(Window.partitionBy(stratum).orderBy("draw", F.hash("*"))),
    )
    sample = (
        ranked.where(col("place") <= quota)
        .orderBy("place", desc("different"), stratum)
        .limit(limit)
    )
    return sample.select(df.columns).toArrow()
