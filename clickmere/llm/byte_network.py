"""A small convolutional classifier for byte windows (based on Kim, 2014).

Bytes are embedded, convolved with filters of several widths and max-pooled over positions.
A softmax layer converts the pooled activations into class probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Small enough for a batch's activations to fit in the CPU cache.
WINDOWS_PER_MATMUL = 64


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. A window is sized to fit the widest filter at ``stride`` positions."""

    stride: int = 64
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16

    @property
    def window_bytes(self) -> int:
        return self.stride + max(self.filter_widths) - 1


class ByteNetwork:
    """Byte-level CNN. Filters share one matrix sized for the widest; narrower ones are masked."""

    def __init__(self, shape: NetworkShape, n_classes: int, rng: np.random.Generator):
        def init_weights(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns)).astype(np.float32)

        fan_ins = (
            np.repeat(shape.filter_widths, shape.filters_per_width)
            * shape.embedding_size
        )
        self.shape = shape
        self.mask = np.arange(fan_ins.max())[:, None] < fan_ins
        self.embedding = init_weights(256, shape.embedding_size, 0.5)
        self.filters = init_weights(*self.mask.shape, fan_ins.max() ** -0.5) * self.mask
        self.filter_bias = init_weights(1, len(fan_ins), 0)
        self.output = init_weights(len(fan_ins), n_classes, 0.1)
        self.output_bias = init_weights(1, n_classes, 0)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        pooled = np.empty((len(windows), self.filters.shape[1]), self.filters.dtype)
        for start in range(0, len(windows), WINDOWS_PER_MATMUL):
            rows = slice(start, start + WINDOWS_PER_MATMUL)
            self._responses(self._taps(windows[rows])).max(axis=0, out=pooled[rows])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of ``parameters``."""
        taps = self._taps(windows)
        rows = np.arange(len(windows))
        activations = self._responses(taps)
        hidden, d_logits = self._classify(activations.max(axis=0))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)

        # Max pooling propagates gradients only to the bytes at each filter's argmax position.
        max_taps = taps[activations.argmax(axis=0), rows[:, None]]
        d_pooled = d_logits @ self.output.T * (hidden > 0)
        patches = self.embedding[max_taps].reshape(*d_pooled.shape, -1)
        d_filters = np.einsum("wfk,wf->kf", patches, d_pooled) * self.mask
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(max_taps.size, -1)
        d_embedding = np.stack(
            [np.bincount(max_taps.ravel(), grad, 256) for grad in d_patches.T], 1
        )
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(0),
            hidden.T @ d_logits,
            d_logits.sum(0),
        ]

    def train(
        self,
        sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float = 0.02,
    ) -> None:
        """Run Adam with learning rate decay on ``(windows, labels)`` from ``sample_batch``."""
        first_moments = [np.zeros_like(parameter) for parameter in self.parameters]
        second_moments = [np.zeros_like(parameter) for parameter in self.parameters]
        for step in range(1, steps + 1):
            step_size = (
                lr
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            updates = zip(
                self.parameters,
                self.gradients(*sample_batch()),
                first_moments,
                second_moments,
            )
            for parameter, gradient, m, v in updates:
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                parameter -= step_size * m / (np.sqrt(v) + 1e-8)

    def _taps(self, windows: np.ndarray) -> np.ndarray:
        """Return the input bytes of the widest filter, indexed by position, window and tap."""
        return sliding_window_view(windows.T, max(self.shape.filter_widths), axis=0)

    def _responses(self, taps: np.ndarray) -> np.ndarray:
        patches = self.embedding.take(taps, axis=0).reshape(-1, len(self.filters))
        return (patches @ self.filters).reshape(*taps.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
