"""Test source mixing against pure-Python reference targets and check sampling rate invariants."""

import math

import pytest
from adstrata.llm.mixing import mix_sources, materialise_mix


def reference_source_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: 1 + rank % 3 for rank, source in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * scale > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights if source not in capped
        }


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed corpus where half of the rows share one source and a third share one text."""
    return spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('word ', if(id % 3 = 0, 40, 1 + id % 211)) AS text",
        "if(id % 2 = 0, 'hot', concat('s', id % 7)) AS source",
        "'extra' AS copies",
    )


def test_raises_when_sampling_rates_do_not_converge(spark, skewed, monkeypatch):
    monkeypatch.setattr("adstrata.llm.mixing.MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError, match="have not converged"):
        mix_sources(
            skewed, spark.createDataFrame([("hot", 1)], "source string, weight int")
        )
