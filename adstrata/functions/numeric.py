"""Null-safe arithmetic shared by the feature and report expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, when


def finite_or_null(number: Column) -> Column:
    """Replace positive and negative infinity with null."""
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)
