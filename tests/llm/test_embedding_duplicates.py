"""Test embedding near-duplicate detection against all-pairs cosine similarity."""

import numpy as np
import pytest

from adstrata.llm import classes, embedding_duplicates
from adstrata.llm.quantiser import train_quantiser, normalise_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def neighbours(vectors, cosines, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_quantiser_bounds_distance_error_and_probes_few_lists():
    vectors = normalise_rows(np.random.default_rng(2).normal(size=(2000, 64)))
    quantiser = train_quantiser(
        list(vectors), lists=64, subspaces=16, threshold=0.93, recall=0.999, seed=0
    )
    list_ids, probed = quantiser.probes(vectors)
    assert probed[np.arange(2000), list_ids].all() and probed.mean() < 0.15
    members = vectors[list_ids == 0]
    codes, errors = quantiser.encode(members, list_ids[list_ids == 0])
    exact = np.linalg.norm(members[:, None] - vectors, axis=2)
    assert (
        np.abs(np.sqrt(quantiser.distances(vectors, codes, 0)) - exact)
        <= errors[:, None] + 1e-5
    ).all()
    assert errors.mean() == pytest.approx(0.28, abs=0.08)
    codes, errors = quantiser.encode(vectors, list_ids)
    assert (
        np.abs(np.sqrt(quantiser.distances(members, codes, list_ids)) - exact.T)
        <= errors[:, None] + 1e-5
    ).all()
