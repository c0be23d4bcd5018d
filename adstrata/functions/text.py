"""Parse numbers, dates and lists from dirty text using only built-in expressions."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_sub,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    weekday,
    when,
)

from adstrata.functions.numeric import finite_or_null

# Zero or more Unicode whitespace characters, including tabs and non-breaking spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"

# A decimal number (one capture group) with optional surrounding whitespace; and digits that fit exactly in a double.
NUMBER_PATTERN = rf"{WHITESPACE_PATTERN}([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){WHITESPACE_PATTERN}"
DIGITS_PATTERN = "[0-9]{1,15}"

_LARGEST_EXACT_DOUBLE = 2.0**53
_BIGINT_LIMIT = 2.0**63


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return regexp_replace(text, rf"\A{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}\z", "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Return whether the text contains the substring, ignoring ASCII case."""
    return text.rlike(f"(?i){re.escape(substring)}")


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return the first capture group if the pattern matches the entire text, otherwise null."""
    return get(regexp_extract_all(text, lit(rf"\A{pattern}\z")), 0)


def to_number(text: Column) -> Column:
    """Parse text as a finite decimal number, returning null if it is invalid.

    A plain cast would also accept ``4d``, ``NaN`` and ``inf``. Most values contain only digits and take
    a fast path that skips the full pattern.
    """
    fast_path = when(text.rlike(rf"\A{DIGITS_PATTERN}\z"), text.cast("bigint"))
    return finite_or_null(
        fast_path.otherwise(extract_full_match(text, NUMBER_PATTERN).cast("double"))
    )


def to_whole_number(text: Column) -> Column:
    """Parse text as a 64-bit integer (including ``1e3`` and ``7.0``), returning null if it is invalid."""
    number_text = extract_full_match(text, NUMBER_PATTERN)
    as_double = number_text.cast("double")
    as_decimal = number_text.try_cast("decimal(38,18)")
    return (
        when(text.rlike(rf"\A{DIGITS_PATTERN}\z"), text.cast("bigint"))
        .when(
            F.abs(as_double) < _LARGEST_EXACT_DOUBLE,
            when(as_double % 1 == 0, as_double.cast("bigint")),
        )
        .when(as_decimal % 1 == 0, as_decimal.try_cast("bigint"))
    )


def truncate_to_bigint(number: Column) -> Column:
    """Truncate a double toward zero, returning null on 64-bit overflow."""
    return when(number < _BIGINT_LIMIT, number.try_cast("bigint"))


def week_start(text: Column) -> Column:
    """Return the Monday on or before a valid ``yyyy-MM-dd`` date; null for any other text."""
    day = when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
    return date_sub(day, weekday(day))


def list_length(text: Column) -> Column:
    """Count the items in a comma-separated list, including empty ones."""
    return octet_length(text) - octet_length(replace(text, lit(","))) + 1


def _item_pattern(values: Iterable[str]) -> str:
    return rf"{WHITESPACE_PATTERN}(?:{'|'.join(map(re.escape, values))}){WHITESPACE_PATTERN}(?![^,])"


def count_items(text: Column, values: Iterable[str]) -> Column:
    """Count the items in a comma-separated list that equal any of the values, ignoring surrounding whitespace."""
    return regexp_count(concat(lit(","), text), lit(f",{_item_pattern(values)}"))


def has_item(text: Column, value: str) -> Column:
    """Return whether a comma-separated list has an item equal to the value, ignoring surrounding whitespace."""
    return text.contains(value) & text.rlike(rf"(?<![^,]){_item_pattern([value])}")
