"""IVF-PQ for unit vectors: a coarse quantiser followed by a product quantiser (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from adstrata.functions.arrays import run_lloyd, nearest_rows, squared_norms

CODEWORDS = 256

_LLOYD_STEPS = 8
_ROWS_PER_CODEWORD = 16
_ROWS_PER_LIST = 8
_CALIBRATION_PAIRS = 50_000
_PAIRS_PER_CHUNK = 2_000


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. Zero rows are left unchanged."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return (
        scaled
        / np.maximum(np.sqrt(squared_norms(scaled)), np.finfo(float).tiny)[:, None]
    )


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ model: inverted list centroids (``centres``) and residual ``codebooks[subspace, code]``.

    A vector probes every list whose squared centroid distance is within ``margin`` of the smallest one.
    """

    centres: np.ndarray
    codebooks: np.ndarray
    margin: float

    def fit_width(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate vectors to the quantiser's dimension. Neither operation increases any distance."""
        dim = self.centres.shape[1]
        return np.pad(vectors[:, :dim], ((0, 0), (0, max(dim - vectors.shape[1], 0))))

    def probes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest inverted list and a mask of all the lists it probes."""
        distances = squared_norms(self.centres) - 2 * vectors @ self.centres.T
        return (
            distances.argmin(axis=1),
            distances <= distances.min(axis=1, keepdims=True) + self.margin,
        )

    def detours(
        self, vectors: np.ndarray, assignments: np.ndarray, lists: np.ndarray
    ) -> np.ndarray:
        """Return each vector's squared distance to its centroid in ``lists`` minus that to its assigned centroid."""
        return squared_norms(vectors - self.centres[lists]) - squared_norms(
            vectors - self.centres[assignments]
        )

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the residuals and each vector's L2 reconstruction error."""
        subvectors = self._split(vectors - self.centres[lists])
        codes = [
            nearest_rows(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        squared_errors = sum(
            squared_norms(subvector - codebook[code])
            for subvector, codebook, code in zip(subvectors, self.codebooks, codes)
        )
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_errors)

    def distances(
        self, queries: np.ndarray, codes: np.ndarray, assignments: np.ndarray | int
    ) -> np.ndarray:
        """Compute squared distances between encoded vectors (rows) and exact queries (columns) using lookup tables."""
        lists, assignments = np.unique(
            np.broadcast_to(assignments, len(codes)), return_inverse=True
        )
        queries, centres, codebooks = (
            a.astype(np.float32) for a in (queries, self.centres[lists], self.codebooks)
        )
        decoded = centres[assignments] + codebooks[
            np.arange(len(codebooks)), codes
        ].reshape(len(codes), -1)
        squared_distances = (squared_norms(queries) - 2 * centres @ queries.T)[
            assignments
        ]
        squared_distances += squared_norms(decoded)[:, None]
        for subvector, codebook, code in zip(self._split(queries), codebooks, codes.T):
            squared_distances += (-2 * codebook @ subvector.T)[code]
        return squared_distances

    def _split(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, len(self.codebooks), axis=1)


def train_quantiser(
    sample: list[np.ndarray],
    lists: int,
    subspaces: int,
    threshold: float,
    recall: float,
    seed: int,
) -> Quantiser:
    """Train a quantiser on three quarters of a sample and calibrate its probing margin on the rest.

    The margin is the smallest value at which a pair with cosine similarity exactly ``threshold`` is compared in some
    list with probability ``recall``. Calibration pairs are generated by perturbing sample vectors along the
    directions in which the data vary.
    """
    rng = np.random.default_rng(seed)
    dim = subspaces * math.ceil(
        np.median([len(vector) for vector in sample]) / subspaces
    )
    vectors = np.zeros((len(sample), dim))
    for row, vector in zip(vectors, sample):
        row[: len(vector)] = vector[:dim]
    vectors = normalise_rows(vectors)
    held_out = vectors[: len(vectors) // 4 + 1]
    training = vectors[len(vectors) // 4 :]

    def fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
        initial_centres = points[rng.permutation(len(points))[:num_clusters]]
        return run_lloyd(
            np.ascontiguousarray(points),
            np.ones(len(points)),
            initial_centres,
            _LLOYD_STEPS,
        )

    centres = fit_kmeans(training, max(1, min(lists, len(training) // _ROWS_PER_LIST)))
    # Keep one list per cluster of near-duplicates; multiple lists would all have to probe each other.
    unit_centres = normalise_rows(centres).astype(np.float32)
    distinct_centres = centres[
        ~np.tril(unit_centres @ unit_centres.T >= threshold, -1).any(axis=1)
    ]
    centres = run_lloyd(training, np.ones(len(training)), distinct_centres, 1)
    residuals = training - centres[nearest_rows(training, centres)]
    subvectors = np.split(
        residuals[: CODEWORDS * _ROWS_PER_CODEWORD], subspaces, axis=1
    )
    quantiser = Quantiser(
        centres,
        np.stack([fit_kmeans(subvector, CODEWORDS) for subvector in subvectors]),
        margin=0.0,
    )

    required_margins = []
    for _ in range(_CALIBRATION_PAIRS // _PAIRS_PER_CHUNK):
        originals = rng.choice(held_out, _PAIRS_PER_CHUNK)
        perturbations = rng.choice(residuals, _PAIRS_PER_CHUNK) - rng.choice(
            residuals, _PAIRS_PER_CHUNK
        )
        orthogonal = normalise_rows(
            perturbations
            - (perturbations * originals).sum(axis=1, keepdims=True) * originals
        )
        neighbours = threshold * originals + math.sqrt(1 - threshold**2) * orthogonal
        assignments = nearest_rows(originals, centres), nearest_rows(
            neighbours, centres
        )
        required_margins.append(
            np.minimum(
                quantiser.detours(originals, *assignments),
                quantiser.detours(neighbours, *assignments[::-1]),
            )
        )
    return replace(
        quantiser, margin=float(np.quantile(required_margins, recall)) + 1e-9
    )
