"""Test ranking across many partitions and connected components on graphs with long paths."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from adstrata.operators.components import connected_components
from adstrata.operators.ranking import percentiles, value_distribution, with_positions
from adstrata.runtime import create_local_df


@pytest.fixture
def many_slices(spark, monkeypatch):
    monkeypatch.setattr("adstrata.operators.ranking.ROWS_PER_SLICE", 10)
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def test_positions_are_cumulative_across_partitions(spark, many_slices):
    df = spark.range(1000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 7)) AS g", "id % 4 + 1 AS w"
    )
    actual = (
        with_positions(df, [desc("id")], ["g"], "w")
        .toPandas()
        .sort_values("id", ascending=False)
    )
    assert (actual.position == actual.groupby("g").w.cumsum() - actual.w).all()
    assert (actual.total == actual.groupby("g").w.transform("sum")).all()


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_positions_handle_null_group_keys(
    spark, many_slices, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("adstrata.operators.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    df = spark.range(300).selectExpr("id", "nullif(string(id % 3), '0') AS g")
    actual = (
        with_positions(df, ["id"], ["g"]).select("id", "position", "total").collect()
    )
    assert sorted(actual) == [(row_id, row_id // 3, 100) for row_id in range(300)]


def test_percentiles_interpolate_like_numpy(spark, many_slices):
    rng = random.Random(1)
    groups = {
        "ties": [float(rng.randrange(9)) for _ in range(401)],
        "wide": [rng.gauss(0, 1e6) for _ in range(50)],
        "one": [2.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    distribution = value_distribution(
        create_local_df(spark, rows, "g string, value double"), ["g"]
    )
    actual = percentiles(distribution, ["g"], [0, 1, 50, 99.5, 100]).collect()
    assert len(actual) == 15
    for name, percentile, value in actual:
        assert value == pytest.approx(
            np.percentile(groups[name], percentile), rel=1e-12
        )


@pytest.mark.parametrize("edges_per_task", [20, 1000])
def test_connected_components_on_path_star_and_cycle_graphs(spark, edges_per_task):
    path = [f"a{n:03d}" for n in random.Random(2).sample(range(400), 400)]
    edges = [("x", *pair) for pair in zip(path, path[1:])]
    edges += [("x", "b99", f"b{n}") for n in range(10, 60)] + [("x", "c", "c")]
    edges += [("y", f"a{n + 100}", f"a{(n + 1) % 30 + 100}") for n in range(30)]
    edges_df = create_local_df(
        spark, edges, "cohort string, source string, target string"
    )
    sizes_df = (
        connected_components(edges_df, edges_per_task)
        .groupBy("cohort", "parent")
        .count()
    )
    assert sorted(sizes_df.collect()) == [
        ("x", "a000", 399),
        ("x", "b10", 50),
        ("y", "a100", 29),
    ]
