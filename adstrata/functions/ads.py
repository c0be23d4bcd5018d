"""Column expressions for the report's impression, audience, geo targeting and spend fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    size,
    substring_index,
    when,
)

from adstrata.functions.numeric import finite_or_null
from adstrata.functions.text import (
    WHITESPACE_PATTERN,
    DIGITS_PATTERN,
    NUMBER_PATTERN,
    extract_full_match,
    list_length,
)

# Audience labels used in the report, and the age brackets in each age group.
NOT_TARGETED = "Not targeted"
UNKNOWN_AGE = "Unknown age"
AGE_GROUPS = {
    "young": ("18-24", "25-34"),
    "middle": ("35-44", "45-54"),
    "older": ("55-64", "≥65"),
}

# An open-ended impression range is estimated at this multiple of its lower bound.
OPEN_RANGE_FACTOR = 1.5

# Spend buckets keyed by exclusive upper bound, with separate buckets for exactly 0 and for overflow.
ZERO_BUCKET = "0"
SPEND_BUCKETS = {
    10_000: "1 - <10k",
    100_000: "10k - 100k",
    1_000_000: "100k - 1M",
    10_000_000: "1M - 10M",
}
TOP_BUCKET = "> 10M"

# Range bounds cannot have a minus sign, and a plain count matches as both the lower and upper bound.
_LOWER_BOUND_PATTERN = rf"{WHITESPACE_PATTERN}(?:≥|>=)[≥>=]*+{NUMBER_PATTERN}"
_RANGE_END_PATTERN = NUMBER_PATTERN.replace("[+-]", "[+]")
_LOW_END = rf"{_RANGE_END_PATTERN}(?:-[^-]*+)?"
_HIGH_END = rf"(?:[^-]*+-)?{_RANGE_END_PATTERN}"


def impressions_midpoint(text: Column) -> Column:
    """Estimate impressions from a range (``3000-4000``), lower bound (``>=10000000``) or count; otherwise null."""
    fast_low, fast_high = (
        substring_index(text, "-", end).cast("bigint") for end in (1, -1)
    )
    lower_bound, low, high = (
        extract_full_match(text, pattern).cast("double")
        for pattern in (_LOWER_BOUND_PATTERN, _LOW_END, _HIGH_END)
    )
    fast_path = when(
        text.rlike(rf"\A{DIGITS_PATTERN}-{DIGITS_PATTERN}\z"),
        (fast_low + fast_high) * 0.5,
    )
    return finite_or_null(
        fast_path.otherwise(
            coalesce(lower_bound * OPEN_RANGE_FACTOR, low * 0.5 + high * 0.5)
        )
    )


def is_targeted(audience: Column) -> Column:
    """Return whether an age or gender list narrows the audience; null for a null list."""
    return audience != NOT_TARGETED


def geo_target_count(places: Column) -> Column:
    """Count the items in a geo target list; 0 for a null or empty list."""
    return when(places != "", list_length(places)).otherwise(0)


def count_districts(places: Column, state_code: Column) -> Column:
    """Count a state's distinct districts in a geo target list, treating ``CA-3 (old map)`` as ``CA-3``."""
    prefix = concat(state_code, lit("-"))
    pattern = concat(
        lit(rf",{WHITESPACE_PATTERN}(\Q"),
        prefix,
        lit(rf"\E[^,(]*?){WHITESPACE_PATTERN}(?![^,(])"),
    )
    districts = regexp_extract_all(concat(lit(","), places), pattern)
    return when(places.contains(prefix), size(array_distinct(districts))).otherwise(0)


def spend_bucket(spend: Column) -> Column:
    """Return the histogram bucket for a lifetime spend; nulls go to the top bucket."""
    bucket = when(spend == 0, ZERO_BUCKET)
    for bound, label in SPEND_BUCKETS.items():
        bucket = bucket.when(spend < bound, label)
    return bucket.otherwise(TOP_BUCKET)
