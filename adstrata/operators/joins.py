"""Join helpers that broadcast a side only if its measured size is small, and handle key skew otherwise."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, isnotnull, lit, pmod, sequence
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from adstrata.runtime import materialize, store_with_observed_metric, write_aside

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 64 << 20
SALT_BUCKETS = 64

_ROW_OVERHEAD_BYTES = 24
_NARROW_ROW_BYTES = MAX_BROADCAST_BYTES // MAX_BROADCAST_ROWS


def prepare_lookup(df: DataFrame, max_rows: int) -> DataFrame:
    """Prepare a narrow DataFrame of at most ``max_rows`` rows for a join whose other side may be skewed.

    Small lookups are broadcast. Large ones are materialized, because adaptive query execution (AQE) splits skewed
    partitions only if both sides come directly from a shuffle, which an aggregation on the join key does not.
    """
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else materialize(df)


def prepare_unsized_lookup(df: DataFrame) -> DataFrame:
    """Like `prepare_lookup`, but first materialize a DataFrame of unknown size and measure its rows and bytes."""
    materialized_df, effective_rows = store_and_measure(df)
    return (
        broadcast(materialized_df)
        if effective_rows <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def store_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows for `prepare_lookup`; a wide row counts as several narrow ones."""
    effective_rows_sql = (
        f"sum(ceil(({_struct_size_sql('', df.schema)}) / {_NARROW_ROW_BYTES}))"
    )
    return store_with_observed_metric(df, effective_rows_sql, write_aside)


def _struct_size_sql(prefix: str, struct: StructType) -> str:
    sizes = (
        _value_size_sql(f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in struct
    )
    return " + ".join(["8L", *sizes])


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    match data_type:
        case StringType() | BinaryType():
            return f"8L + coalesce(octet_length({expr}), 0)"
        case StructType():
            return _struct_size_sql(f"{expr}.", data_type)
        case ArrayType(elementType=element):
            return f"coalesce(aggregate({expr}, 8L, (so_far, one) -> so_far + {_value_size_sql('one', element)}), 8L)"
        case MapType(keyType=key, valueType=value):
            return _value_size_sql(
                f"map_entries({expr})",
                ArrayType(StructType().add("key", key).add("value", value)),
            )
    return "8L"


class KeySet(NamedTuple):
    """A key column's distinct non-null values, materialized and sized for semi and anti joins."""

    key: str
    values: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeySet:
        keys_df = df.select(key).where(isnotnull(key)).distinct()
        values, size_bytes = store_with_observed_metric(
            keys_df, f"sum(octet_length(`{key}`) + {_ROW_OVERHEAD_BYTES})"
        )
        return cls(key, values, size_bytes <= MAX_BROADCAST_BYTES)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (left semi join)."""
        if self.is_small or not df.isStreaming:
            return self._join(df, "left_semi")
        # Stateful streaming queries run without AQE, so salt the join key to handle skew.
        salted_df = df.withColumn("salt", pmod(F.hash(*df.columns), lit(SALT_BUCKETS)))
        salted_keys_df = self.values.withColumn(
            "salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
        )
        return salted_df.join(
            salted_keys_df.hint("merge"), [self.key, "salt"], "left_semi"
        ).drop("salt")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (left anti join)."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            self.values.hint("broadcast" if self.is_small else "merge"), self.key, how
        )
