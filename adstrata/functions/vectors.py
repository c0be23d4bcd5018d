"""Column expressions over ``array<double>`` vectors and over small fitted models."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    from_json,
    lit,
    sqrt,
    try_element_at,
    zip_with,
)

_HASH_RANGE = 2**53


def nested_literal(value: Any, data_type: str) -> Column:
    """Build one constant-folded literal from a small nested value (lists for arrays, dicts for maps and structs)."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(
    mapping: Mapping[Any, Any], key: Column | str, value_type: str
) -> Column:
    """Look up each row's key in a small mapping, returning null for missing keys."""
    string_key = (
        expr(f"string(`{key}`)") if isinstance(key, str) else key.cast("string")
    )
    return try_element_at(
        nested_literal(dict(mapping), f"map<string,{value_type}>"), string_key
    )


def stable_uniform(key: str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), so results are deterministic across task retries."""
    return expr(f"pmod(xxhash64({seed}L, `{key}`), {_HASH_RANGE}) / {_HASH_RANGE}")


def _array_sum(terms: Column) -> Column:
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return _array_sum(zip_with(left, right, lambda x, y: x * y))


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return sqrt(_array_sum(zip_with(left, right, lambda x, y: F.pow(x - y, 2))))


def elementwise(sql_template: str, num_dims: int) -> Column:
    """Build an array by expanding a SQL template for each index ``{i}``, such as the aggregate ``sum(vec[{i}])``."""
    return expr(
        f"array({', '.join(sql_template.format(i=i) for i in range(num_dims))})"
    )
