"""A small byte-level convolutional network with filters of several widths, max pooling and a softmax layer.

Inputs are one-hot encoded, so a filter's activation at a position is the sum of one table lookup per kernel offset.
Only the position selected by max pooling receives a gradient.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Token used to pad a window past the end of its text.
PADDING = 256

_BATCH = 64
# Training crops vary in length so that short texts and the tails of long ones are also classified reliably.
_MIN_CROP_LENGTH = 8
_LEARNING_RATE = 0.02
# Adam decay rates for the first and second moment estimates (beta1, beta2).
_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True, eq=False)
class ByteNetwork:
    filters: list[
        np.ndarray
    ]  # one array per width, shape (width, n_symbols, n_filters)
    weights: np.ndarray  # shape (total_filters, n_classes)
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities, one row per window. ``windows`` has shape (length, n_windows)."""
        pooled = [
            _convolve(filter_bank, windows).max(axis=0) for filter_bank in self.filters
        ]
        return self._softmax(np.maximum(np.hstack(pooled), 0))

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        feature_maps = [_convolve(filter_bank, windows) for filter_bank in self.filters]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        batch_idx = np.arange(len(labels))
        logit_grad = self._softmax(features)
        logit_grad[batch_idx, labels] -= 1
        logit_grad /= len(labels)
        pooled_grads = np.hsplit(
            logit_grad @ self.weights.T * (features > 0), len(self.filters)
        )

        filter_grads = [np.zeros_like(filter_bank) for filter_bank in self.filters]
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            max_pos = feature_map.argmax(axis=0)
            for offset, grad in enumerate(filter_grad):
                np.add.at(
                    grad,
                    (
                        windows[max_pos + offset, batch_idx[:, None]],
                        np.arange(grad.shape[1]),
                    ),
                    pooled_grad,
                )
        return [*filter_grads, features.T @ logit_grad, logit_grad.sum(axis=0)]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum keeps the summation order independent of the rest of the batch.
        logits = np.einsum("wf,fc->wc", features, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of ``length`` symbols per start offset, padded from the matching end offset onward."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def train(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    *,
    window: int,
    widths: tuple[int, ...],
    filters_per_width: int,
    steps: int,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam on random crops, sampling classes uniformly. The texts must be sorted by label."""
    rng = np.random.default_rng(seed)
    class_offsets = np.searchsorted(labels, np.arange(labels[-1] + 2))
    n_classes = len(class_offsets) - 1

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    filters = [init_weights(width, PADDING + 1, filters_per_width) for width in widths]
    network = ByteNetwork(
        filters,
        init_weights(len(widths) * filters_per_width, n_classes),
        np.zeros(n_classes, np.float32),
    )
    for filter_bank in filters:
        # Zero the weights of bytes absent from the training data so they don't affect predictions.
        filter_bank[:, np.bincount(data, minlength=PADDING + 1) == 0] = 0
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network.parameters()] for _ in range(2)
    )
    min_length = min(window, max(_MIN_CROP_LENGTH, *widths))
    for step in range(1, steps + 1):
        length = round(min_length * (window / min_length) ** rng.random())
        batch_labels = rng.integers(n_classes, size=_BATCH)
        text_indices = rng.integers(
            class_offsets[batch_labels], class_offsets[batch_labels + 1]
        )
        starts = offsets[text_indices]
        ends = offsets[text_indices + 1]
        crops = extract_windows(
            data,
            rng.integers(starts, np.maximum(starts, ends - length) + 1),
            ends,
            length,
        )

        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _DECAY**step)
        )
        grads = network.gradients(crops, batch_labels)
        for param, grad, first_moment, second_moment in zip(
            network.parameters(), grads, first_moments, second_moments
        ):
            first_moment += (1 - _DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _convolve(filter_bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the feature map, with shape (n_positions, n_windows, n_filters)."""
    n_positions = len(windows) - len(filter_bank) + 1
    feature_map = filter_bank[0].take(windows[:n_positions], axis=0)
    for offset in range(1, len(filter_bank)):
        feature_map += filter_bank[offset].take(
            windows[offset : offset + n_positions], axis=0
        )
    return feature_map
