"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from adstrata.llm.queries import load_default_encoder


@pytest.fixture(params=["small_tables", "odd_corpus"])
def corpus(request):
    """Return a table directory, parametrised over the sample corpus and the edge-case corpus."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def inputs_of(monkeypatch):
    """Provide a helper that spies on a module function and returns a list recording each call's first argument."""

    def spy(module, name):
        original, inputs = getattr(module, name), []
        monkeypatch.setattr(
            module,
            name,
            lambda first, *args: inputs.append(first) or original(first, *args),
        )
        return inputs

    return spy


@pytest.fixture(scope="session")
def encoder():
    return load_default_encoder()
