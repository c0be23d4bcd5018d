"""Tests that empty input tables produce empty or all-zero results without raising."""

import pytest

from adstrata.plans.inspection import inspect_tables
from adstrata.queries import (
    clustering,
    features,
    inspection,
    loading,
    outliers,
    segments,
    updates,
)
from adstrata.sources.store import TableStore
from tests.odd_tables import write_tables

QUERIES = [
    query
    for module in (
        loading,
        inspection,
        features,
        outliers,
        clustering,
        segments,
        updates,
    )
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and not name.startswith("_")
]
EXPECTED_ROW_COUNTS = {
    "snapshot_log_append": 3,
    "inspect_loaded_tables": 6,
    "column_type_report": 35,
    "numeric_column_profile": 7,
    "text_column_profile": 12,
    "column_profile_approx": 15,
    "us_state_coverage": 1,
    "region_parse_quality": 1,
    "full_run_summary": 1,
    "full_run_summary_approx": 1,
    "adjusted_rand_agreement": 1,
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_query_handles_empty_tables(query, query_result):
    assert query_result.num_rows == EXPECTED_ROW_COUNTS.get(query.__name__, 0)


def test_inspection_reports_missing_columns(spark, odd_tables, tmp_path):
    stats_df = TableStore(spark, odd_tables).read("advertiser_stats")
    TableStore(spark, tmp_path).replace("advertiser_stats", stats_df.drop("elections"))
    reports = inspect_tables(spark, str(tmp_path), str(tmp_path / "reports"))
    assert {("advertiser_stats", "elections"), ("creative_stats", "ad_id")} <= set(
        reports["absent_columns"].collect()
    )
    assert {row.column_name for row in reports["text_profile"].collect()} == {
        "advertiser_name",
        "regions",
    }
