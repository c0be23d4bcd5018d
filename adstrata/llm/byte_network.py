"""A small convolutional classifier for byte windows: filters of several widths, max pooling and a softmax."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text; this byte never occurs in valid UTF-8.
PADDING = 0xFF

_WINDOWS_PER_CHUNK = 16
_BATCH_WINDOWS = 96
_MIN_EXAMPLE_LENGTH = 6
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.02
# Adam's beta1 and beta2: the decay rates of the first and second moment estimates.
_MEAN_MEMORY, _SQUARE_MEMORY = 0.9, 0.99


class ByteNetwork(NamedTuple):
    """Model parameters. Bytes are one-hot encoded, so a convolution is a sum of rows of ``filters[offset, byte]``.

    All filters are zero-padded to the maximum filter width.
    """

    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    class_biases: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities of each window, convolving in small chunks that fit in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_biases)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_CHUNK):
            chunk = slice(start, start + _WINDOWS_PER_CHUNK)
            self._convolve(windows[chunk]).max(axis=0, out=pooled[chunk])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the gradients of the mean cross-entropy. They flow only through each filter's maximum activation."""
        activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        features, logit_grads = self._classify(activations.max(axis=0))
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        feature_grads = logit_grads @ self.weights.T * (features > 0)

        filter_grads = np.zeros_like(self.filters)
        num_filters = len(self.filter_biases)
        for offset, offset_grads in enumerate(filter_grads):
            flat_indices = np.take_along_axis(
                windows, max_positions + offset, axis=1
            ).astype(np.int64) * num_filters + np.arange(num_filters)
            offset_grads.flat = np.bincount(
                flat_indices.ravel(), feature_grads.ravel(), offset_grads.size
            )
        return ByteNetwork(
            filter_grads,
            feature_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return the filter activations, indexed by (position, window, filter)."""
        columns = windows.T.astype(np.intp, order="C")
        num_positions = len(columns) - len(self.filters) + 1
        activations = self.filters[0].take(columns[:num_positions], axis=0)
        for offset in range(1, len(self.filters)):
            activations += self.filters[offset].take(
                columns[offset : offset + num_positions], axis=0
            )
        return activations

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0)
        logits = features @ self.weights + self.class_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int],
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam on windows with zero-based class labels.

    Classes are sampled by the square root of their size, so rare classes are learned but a spurious label does no harm.
    Examples are randomly truncated, so the network learns from weak evidence and is not overconfident on short texts.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    class_order = np.argsort(labels, kind="stable")
    class_starts = np.cumsum(class_counts) - class_counts
    filter_widths = np.repeat(widths, filters_per_width)
    width_mask = np.arange(max(widths))[:, None, None] < filter_widths
    shapes = [
        (max(widths), 256, len(filter_widths)),
        len(filter_widths),
        (len(filter_widths), len(class_counts)),
        len(class_counts),
    ]
    network = ByteNetwork(
        *(rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes)
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )

    for step in range(1, steps + 1):
        np.multiply(network.filters, width_mask, out=network.filters)
        batch_labels = rng.choice(
            len(class_counts),
            _BATCH_WINDOWS,
            p=np.sqrt(class_counts) / np.sqrt(class_counts).sum(),
        )
        batch = windows[
            class_order[
                class_starts[batch_labels] + rng.integers(class_counts[batch_labels])
            ]
        ]
        lengths = _MIN_EXAMPLE_LENGTH * (
            2 * windows.shape[1] / _MIN_EXAMPLE_LENGTH
        ) ** rng.random((len(batch), 1))
        batch[np.arange(windows.shape[1]) >= lengths] = PADDING

        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for param, gradient, first_moment, second_moment in zip(
            network,
            network.gradients(batch, batch_labels),
            first_moments,
            second_moments,
        ):
            first_moment += (1 - _MEAN_MEMORY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MEMORY) * (
                np.square(gradient) - second_moment
            )
            denominator = np.sqrt(second_moment / (1 - _SQUARE_MEMORY**step)) + 1e-6
            param -= learning_rate * (
                first_moment / (1 - _MEAN_MEMORY**step) / denominator
                + _WEIGHT_DECAY * param
            )
    return network._replace(filters=network.filters * width_mask)
