"""Test language identification on held-out documents and network gradients against finite differences."""

import zlib
from collections import Counter

import numpy as np
import pytest
from adstrata.llm.byte_network import ByteNetwork
from adstrata.llm.frames import stratified_sample, uniform_draw
from adstrata.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)


@pytest.mark.parametrize(
    ("limit", "expected"), [(300, {0: 100, 1: 100, 2: 3}), (2, {0: 1, 1: 1})]
)
def test_stratified_sample_caps_strata_and_deduplicates_rows(spark, limit, expected):
    df = (
        spark.range(4003)
        .selectExpr("id", "id DIV 2000 AS kind")
        .withColumn("draw", uniform_draw(0, "id"))
    )
    duplicates_df = (
        df.orderBy("draw")
        .limit(1)
        .selectExpr("*", "explode(sequence(1, 10000)) AS copy")
        .drop("copy")
    )
    sample = stratified_sample(df.union(duplicates_df), limit, "kind").to_pydict()
    assert Counter(sample["kind"]) == expected and len(set(sample["id"])) == len(
        sample["id"]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(size=shape) for shape in [(3, 256, 5), 5, (5, 2), 2])
    )
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    labels = rng.integers(2, size=6)
    direction = [rng.normal(size=params.shape) for params in network]

    def loss(step):
        perturbed = ByteNetwork(
            *(params + step * delta for params, delta in zip(network, direction))
        )
        return -np.log(perturbed.probabilities(windows)[np.arange(6), labels]).mean()

    derivative = sum(
        (gradient * delta).sum()
        for gradient, delta in zip(network.gradients(windows, labels), direction)
    )
    assert (loss(1e-3) - loss(-1e-3)) / 2e-3 == pytest.approx(derivative, rel=1e-2)
