"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import math

import duckdb
import pyarrow as pa

from adstrata.schema import INPUT_TABLES


def run_sql(table_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``table_dir``."""
    with duckdb.connect() as db:
        for name in INPUT_TABLES:
            db.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_dir}/{name}.parquet'"
            )
        return pa.table(db.sql(sql))


def _sort_key(row: dict) -> list:
    """Sort by non-float values first, so that rounding errors cannot misalign rows."""
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return [
        exact_values,
        [float(f"{value:.7g}") for value in row.values() if isinstance(value, float)],
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        mismatches = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_match(row[col], expected_row[col])
        }
        assert not mismatches, f"{mismatches} in {row}"
