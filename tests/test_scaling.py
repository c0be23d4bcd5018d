"""Tests for the scaler: missing values, constant features, per-state scaling and serialization."""

import json
import math

import pytest

from adstrata.operators.scaling import Scaler
from adstrata.runtime import create_local_df

SCHEMA = "state_code string, advertiser_id string, total_spend double, pct_video double, geo_hhi double"


def vectors(scaler, df):
    return {row.id: row.vec for row in scaler.vectorize(df).collect()}


def test_imputes_missing_values_with_training_median(spark):
    rows = [
        ("A", "a", 0.0, 0.1, None),
        ("A", "b", 1 - math.e**2, 0.1, None),
        ("A", "unfitted", math.nan, 2.1, 4.0),
    ]
    df = create_local_df(
        spark,
        [*rows, ("B", "c", 5.0, 0.3, 1.0), ("C", "unfitted too", 1.0, 1.0, 1.0)],
        SCHEMA,
    )
    scaler = Scaler.fit(df, on="advertiser_id NOT LIKE 'unfitted%'")
    assert scaler.features == ("total_spend", "pct_video", "geo_hhi")
    assert vectors(scaler, df) == {
        "a": [pytest.approx(-1), 0, 0],
        "b": [pytest.approx(1), 0, 0],
        "unfitted": pytest.approx([math.log1p((math.e**2 - 1) / 2) - 1, 2, 4]),
        "c": [0, 0, 0],
    }


def test_restored_scaler_imputes_nulls_when_training_data_had_none(spark):
    train_df = create_local_df(
        spark,
        [("A", name, 0.0, pct, 1.0) for name, pct in zip("abc", (0.0, 0.2, 1.0))],
        SCHEMA,
    )
    restored_scaler = Scaler.from_document(
        json.loads(json.dumps(Scaler.fit(train_df, reusable=True).to_document()))
    )
    unseen_df = create_local_df(spark, [("A", "new", None, None, None)], SCHEMA)
    assert (
        vectors(restored_scaler, unseen_df)["new"]
        == vectors(Scaler.fit(train_df), train_df)["b"]
    )
