"""A small convolutional network that classifies fixed-length windows of bytes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

PADDING = 256

_WINDOW_BATCH_SIZE = 64
_LEARNING_RATE = 0.03
_MOMENTUM = 0.9
_VARIANCE_MOMENTUM = 0.99


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of `length` symbols per start offset, padded from its end offset onward."""
    indices = np.arange(length)[:, None] + starts
    symbols = np.append(data, np.int16(PADDING))
    return symbols[np.where(indices < ends, indices, -1)]


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return convolution activations indexed by position, window and filter.

    With one-hot input, applying each kernel offset reduces to a table lookup.
    """
    n_positions = len(windows) - len(kernel) + 1
    activations = kernel[0].take(windows[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        activations += kernel[offset].take(
            windows[offset : offset + n_positions], axis=0
        )
    return activations


class ByteNetwork:
    """A CNN with multiple kernel sizes, global max pooling, ReLU and a softmax output layer."""

    def __init__(
        self,
        n_labels: int,
        kernel_sizes: Sequence[int],
        n_filters: int,
        rng: np.random.Generator,
    ) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return 0.1 * rng.standard_normal(shape, np.float32)

        self.filters = [
            init_weights(size, PADDING + 1, n_filters) for size in kernel_sizes
        ]
        self.weights = init_weights(len(kernel_sizes) * n_filters, n_labels)
        self.bias = np.zeros(n_labels, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = np.einsum("wf,fl->wl", features, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of label probabilities for each column of `windows`."""
        features = np.empty((windows.shape[1], len(self.weights)), np.float32)
        for start in range(0, len(features), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            symbols = windows[:, batch].astype(np.intp)
            features[batch] = np.hstack(
                [_convolve(kernel, symbols).max(0) for kernel in self.filters]
            )
        return self._softmax(np.maximum(features, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each array in `parameters`."""
        activations = [_convolve(kernel, windows) for kernel in self.filters]
        features = np.maximum(
            np.hstack([activation.max(0) for activation in activations]), 0
        )
        window_indices = np.arange(len(labels))
        logit_grads = self._softmax(features)
        logit_grads[window_indices, labels] -= 1
        logit_grads /= len(labels)
        feature_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (features > 0), len(self.filters)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for kernel_grad, activation, feature_grad in zip(
            kernel_grads, activations, feature_grads
        ):
            # Max pooling backpropagates only through the bytes at each filter's maximum activation.
            max_positions = activation.argmax(0)
            filter_indices = np.arange(activation.shape[2])
            for offset, offset_grad in enumerate(kernel_grad):
                symbols = windows[max_positions + offset, window_indices[:, None]]
                np.add.at(offset_grad, (symbols, filter_indices), feature_grad)
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(0)]

    def fit(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], n_steps: int
    ) -> None:
        """Train on `n_steps` batches of windows and labels, using Adam with learning rate decay."""
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        for step, batch in zip(range(1, n_steps + 1), batches):
            bias_correction = (1 - _VARIANCE_MOMENTUM**step) ** 0.5 / (
                1 - _MOMENTUM**step
            )
            learning_rate = (
                _LEARNING_RATE * bias_correction * (1 - (step - 1) / n_steps)
            )
            updates = zip(self.parameters, self.gradients(*batch), moments)
            for param, gradient, (first_moment, second_moment) in updates:
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                # The epsilon prevents division by zero for bytes that never occur.
                second_moment += (1 - _VARIANCE_MOMENTUM) * (
                    gradient**2 + 1e-12 - second_moment
                )
                param -= learning_rate * first_moment / np.sqrt(second_moment)
