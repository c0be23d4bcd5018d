"""Tests that large-data code paths return the same results and that query plans have no bottlenecks."""

import pytest

from adstrata.operators.features import (
    GEO_MEASURES,
    SUBDIVISION,
    build_features,
    build_features_by_region,
)
from adstrata.operators.joins import prepare_unsized_lookup
from adstrata.queries import features, inspection, outliers, segments, updates
from adstrata.queries.inputs import read_feature_inputs
from adstrata.runtime import collect_bounded, create_local_df
from adstrata.schema import ADVERTISER, CALIFORNIA
from tests.comparing import assert_same_rows, run_sql
from tests.test_queries_against_sql import SQL_BY_QUERY


@pytest.mark.parametrize(
    "query",
    [
        outliers.nearest_neighbours,
        outliers.outlier_spend_list,
        updates.refresh_features_after_updates,
        updates.stream_region_weekly_spend,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_sql_with_small_data_optimisations_disabled(
    spark, odd_tables, monkeypatch, query
):
    for threshold in (
        "joins.MAX_BROADCAST_ROWS",
        "joins.MAX_BROADCAST_BYTES",
        "ranking.ROWS_PER_SLICE",
    ):
        monkeypatch.setattr(f"adstrata.operators.{threshold}", 0)
    assert_same_rows(
        query(spark, odd_tables).toArrow(), run_sql(odd_tables, SQL_BY_QUERY[query])
    )


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(query):
        query(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_rollup_uses_one_pruned_scan_and_one_shuffle_with_partial_aggregation(plan_of):
    plan = plan_of(features.creative_rollup)
    assert plan.count(") Exchange") == plan.count(") Scan parquet") == 1
    assert (
        "partial_sum" in plan
        and "geo_targeting_excluded" not in plan
        and "Python" not in plan
    )


def test_region_features_count_states_without_shuffling_by_subdivision(
    spark, odd_tables, capsys
):
    inputs = read_feature_inputs(spark, odd_tables)
    first_id, second_id, third_id = (
        row[ADVERTISER] for row in build_features(inputs).select(ADVERTISER).take(3)
    )
    # Synthetic spend with a duplicate row, two spellings of one state, empty and null subdivisions and a null advertiser.
    spend_rows = [
        (first_id, "CA", "5"),
        (first_id, "CA", "5"),
        (first_id, "California", "2"),
        (first_id, "", "x"),
        (first_id, None, "4"),
    ]
    spend_rows += [(second_id, None, "3"), (None, "TX", "9")]
    geo_spend_df = create_local_df(
        spark,
        spend_rows,
        f"{ADVERTISER} string, {SUBDIVISION} string, spend_usd string",
    )
    inputs = inputs._replace(advertiser_geo_spend=geo_spend_df)
    region_features_df = build_features_by_region(inputs, [CALIFORNIA]).select(
        ADVERTISER, *GEO_MEASURES
    )
    region_features_df.explain()
    assert not any(
        SUBDIVISION in line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hash" in line
    )
    assert_same_rows(
        region_features_df.toArrow(),
        build_features(inputs).select(region_features_df.columns).toArrow(),
    )
    state_counts = dict(region_features_df.select(ADVERTISER, "num_states").collect())
    assert (
        state_counts[first_id],
        state_counts[second_id],
        state_counts[third_id],
    ) == (3, 0, 0)


@pytest.mark.parametrize(
    "query", [segments.segment_top_spenders, inspection.text_column_profile]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    plan = plan_of(query)
    assert "WindowGroupLimit" in plan and ", Partial" in plan


@pytest.mark.parametrize(
    "shape",
    ["{}", "binary({})", "array(array({}), NULL)", "map(1, named_struct('a.b', {}))"],
)
def test_lookup_with_few_rows_but_large_values_is_not_broadcast(
    spark, monkeypatch, capsys, shape
):
    monkeypatch.setattr("adstrata.operators.joins.MAX_BROADCAST_ROWS", 20)
    for length, is_broadcast in ((10, True), (5000, False)):
        value_expr = shape.format(f"if(id = 0, NULL, repeat('x', {length}))")
        prepare_unsized_lookup(
            spark.range(10).selectExpr("id", f"{value_expr} AS `odd``name`")
        ).explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_collect_bounded_raises_when_row_limit_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")
