"""Signed change rows for a table, and aggregates maintained incrementally from them without a rescan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from adstrata.operators import creatives, features
from adstrata.schema import ADVERTISER, CALIFORNIA, Region

CHANGE = "change"
SUMS = "exact_sums"
COPIES_PER_PIECE = 10_000

# A double is a 53-bit integer mantissa times a power of two. Exponents are rounded down in steps of 8 bits, which
# keeps their cardinality low while the mantissa still fits in 64 bits. Each infinity gets a reserved exponent.
_SCALE = """int(CASE WHEN abs(value) = double('inf') THEN 2000 + signum(value)
                     ELSE greatest(8 * floor(log2(abs(value)) / 8) - 53, -1074) END)"""
_DIGITS = "CAST(bigint(if(abs(value) = double('inf'), signum(value), value / pow(2, scale))) AS decimal(38, 0))"
_ROLLUP_EXPRESSIONS = {
    "ads": "1",
    "ca_ad_count": "int(ad_id IS NOT NULL)",
    **features.AD_MEANS,
}


def net_changes(
    inserted_df: DataFrame | None, deleted_df: DataFrame | None
) -> DataFrame:
    """Return the multiset difference in both directions, with a leading ``change`` of 1 (insert) or -1 (delete).

    Rows are compared on all columns with null-safe equality. One input may be ``None``, which avoids the shuffle.
    """
    inputs = ((inserted_df, 1), (deleted_df, -1))
    signed_dfs = [
        df.select(lit(sign).alias(CHANGE), "*") for df, sign in inputs if df is not None
    ]
    if len(signed_dfs) == 1:
        return signed_dfs[0]
    union_df = signed_dfs[0].unionByName(signed_dfs[1], allowMissingColumns=True)
    columns = [f"`{name}`" for name in union_df.columns[1:]]
    # Explode duplicates in chunks so that a heavily duplicated row never produces one huge array.
    explode_chunks = (
        f"explode(sequence(abs({CHANGE}), 1, -{COPIES_PER_PIECE})) AS _copies_left"
    )
    explode_copies = f"explode(array_repeat(int(sign({CHANGE})), int(least(_copies_left, {COPIES_PER_PIECE})))) AS {CHANGE}"
    return (
        union_df.groupBy(*columns)
        .agg(F.sum(CHANGE).alias(CHANGE))
        .where(col(CHANGE) != 0)
        .selectExpr("*", explode_chunks)
        .selectExpr(explode_copies, *columns)
    )


def exact_sums(changes_df: DataFrame, key: str, terms: Sequence[Column]) -> DataFrame:
    """Sum each term times the row's ``change`` per key into `SUMS`. Use `total` to read a sum.

    Floating-point sums do not support retraction: adding and then subtracting 1e30 loses the low-order digits.
    These sums are stored as integers, one per term and exponent, so they are order-independent and retractions
    are exact. Null terms count as 0, and terms must not be NaN.
    """
    exploded_terms = posexplode(array(*(term.cast("double") for term in terms))).alias(
        "term", "value"
    )
    digits_df = (
        changes_df.select(key, CHANGE, exploded_terms)
        .where("value != 0")
        .withColumn("scale", expr(_SCALE))
        .withColumn("digits", expr(_DIGITS) * col(CHANGE))
    )
    return _collect_sums(digits_df, key)


def merge_sums(key: str, *sum_dfs: DataFrame) -> DataFrame:
    """Merge several `exact_sums` results. A key whose sums all cancel out gets an empty array."""
    return _collect_sums(
        reduce(DataFrame.union, (df.select(key, inline(SUMS)) for df in sum_dfs)), key
    )


def total(term_index: int) -> Column:
    """Return the `exact_sums` total for the term at the given index, as a double."""
    value_sql = (
        f"if(part.term = {term_index}, double(part.digits) * pow(2, part.scale), 0)"
    )
    return expr(f"aggregate({SUMS}, 0D, (so_far, part) -> so_far + {value_sql})")


def _collect_sums(digits_df: DataFrame, key: str) -> DataFrame:
    """Collect each key's non-zero partial sums into an array: at most 265 per term, regardless of row count."""
    sums_df = digits_df.groupBy(key, "term", "scale").agg(
        F.sum("digits").alias("digits")
    )
    nonzero_sums = collect_list(
        when(col("digits") != 0, struct("term", "scale", "digits"))
    )
    return sums_df.groupBy(key).agg(sort_array(nonzero_sums).alias(SUMS))


def rollup_sums(ad_changes_df: DataFrame, region: Region = CALIFORNIA) -> DataFrame:
    """Aggregate ad changes into per-advertiser deltas for the sums underlying `features.creative_rollup`."""
    metrics_df = features.with_ad_measures(
        creatives.region_ads(ad_changes_df, region), lit(region.code)
    )
    return exact_sums(
        metrics_df, ADVERTISER, [*map(expr, _ROLLUP_EXPRESSIONS.values())]
    )


def rollup_from_sums(*sum_dfs: DataFrame) -> DataFrame:
    """Merge `rollup_sums` results into the creative rollup, keeping the sums and dropping advertisers with no ads."""
    totals = {
        name: total(term_index) for term_index, name in enumerate(_ROLLUP_EXPRESSIONS)
    }
    means = ((totals[name] / totals["ads"]).alias(name) for name in features.AD_MEANS)
    with_ads_df = merge_sums(ADVERTISER, *sum_dfs).where(totals["ads"] > 0)
    return with_ads_df.select(
        ADVERTISER,
        totals["ca_ad_count"].cast("bigint").alias("ca_ad_count"),
        *means,
        SUMS,
    )
