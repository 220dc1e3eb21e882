"""Train MLlib's multilayer perceptron at scale: the same network, loss and L-BFGS, with vectorised gradients.

Weights use MLlib's flat layout: each layer's row-major (inputs x outputs) weight matrix, followed by its biases.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import DataFrame

from cohortkit.functions.columns import zero_filled_columns_sql, quoted
from cohortkit.operators.blocks import cache_blocks, to_blocks

# Rows per matrix multiplication. Small batches fit in the CPU cache and need no threads beyond the task's own.
_MATMUL_BATCH_ROWS = 512
_SLICE_ROWS = 4 * _MATMUL_BATCH_ROWS

# These constants match MLlib's optimiser.
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_CONVERGENCE_WINDOW = 20
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9
_MAX_LINE_SEARCH_STEPS = 20


class NetworkOptimizer:
    """Resumable full-batch L-BFGS optimiser that caches each iteration's weights to avoid recomputing them."""

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        layers: Sequence[int],
        start: np.ndarray,
    ):
        def to_training_arrays(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if not (
                np.isin(columns[0], range(layers[-1])).all()
                and np.isfinite(columns).all()
            ):
                raise ValueError(
                    f"{label} or a feature holds a value that cannot be learnt"
                )
            return columns[1:].astype(np.float32), columns[0].astype(
                np.min_scalar_type(layers[-1])
            )

        columns = [
            "0L AS _id",
            f"double({quoted(label)})",
            *zero_filled_columns_sql(features),
        ]
        blocks = to_blocks(df.selectExpr(*columns), to_training_arrays)
        self._blocks = cache_blocks(blocks, df.count() * len(features))
        self._layers = list(layers)
        self._path, self._steps = [start], self._descend(start)

    def weights(self, iterations: int) -> np.ndarray:
        """Return the weights after ``iterations`` steps, or the final weights if the optimiser converges earlier."""
        self._path.extend(islice(self._steps, max(iterations + 1 - len(self._path), 0)))
        return self._path[min(iterations, len(self._path) - 1)]

    def _evaluate(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        layers = self._layers
        totals = sum(
            self._blocks.mapPartitions(
                lambda blocks: [_sum_loss_and_gradient(blocks, layers, weights)]
            ).collect()
        )
        return totals[1] / totals[0], totals[2:] / totals[0]

    def _descend(self, weights: np.ndarray) -> Iterator[np.ndarray]:
        loss, gradient = self._evaluate(weights)
        losses = [loss]
        history = deque(maxlen=_LBFGS_HISTORY_SIZE)
        while np.linalg.norm(gradient) > max(_TOLERANCE * loss, 1e-8):
            direction = _lbfgs_direction(gradient, history)
            slope = gradient @ direction
            step = 1.0
            low = 0.0
            high = math.inf
            for _ in range(_MAX_LINE_SEARCH_STEPS):
                new_loss, new_gradient = self._evaluate(weights + step * direction)
                if not new_loss <= loss + _WOLFE_C1 * step * slope:
                    high = step
                elif new_gradient @ direction < _WOLFE_C2 * slope:
                    low = step
                else:
                    break
                step = min((low + high) / 2, 2 * step)
            else:
                if not history:
                    return
                history.clear()
                continue
            history.append((step * direction, new_gradient - gradient))
            weights = weights + step * direction
            loss = new_loss
            gradient = new_gradient
            losses.append(loss)
            yield weights
            if max(losses[-_CONVERGENCE_WINDOW:]) - loss <= _TOLERANCE * losses[0]:
                return


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion over recent steps and gradient deltas."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _sum_loss_and_gradient(
    blocks: Iterable[Sequence[np.ndarray]], layers: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    """Return the row count, the summed cross-entropy loss and its gradient, packed into one array."""
    totals = np.zeros(len(weights) + 2)
    parameters = _unpack_layer_weights(weights.astype(np.float32), layers)
    gradients = _unpack_layer_weights(totals[2:], layers)
    for inputs, labels in _iter_stacked_batches(blocks):
        activations = [inputs]
        for matrix, bias in parameters[:-1]:
            hidden = (matrix.T / 2) @ activations[-1]
            hidden += bias[:, None] / 2
            np.tanh(hidden, out=hidden)
            hidden += 1
            hidden *= 0.5
            activations.append(hidden)
        logits = parameters[-1][0].T @ activations[-1] + parameters[-1][1][:, None]
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        one_hot = labels == np.arange(layers[-1], dtype=labels.dtype)[:, None]
        totals[:2] += labels.size, -(logits * one_hot).sum(dtype=float)
        error = np.exp(logits) - one_hot
        for layer_input, (matrix, _), (weight_grad, bias_grad) in reversed(
            list(zip(activations, parameters, gradients))
        ):
            weight_grad += (layer_input @ error.swapaxes(1, 2)).sum(axis=0)
            bias_grad += np.einsum("ijk->j", error)
            if layer_input is not inputs:
                error = matrix @ error
                error *= layer_input
                error *= 1 - layer_input
    return totals


def _iter_stacked_batches(
    blocks: Iterable[Sequence[np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slices of the inputs and labels, each as a stack of matrices with one column per sample."""
    for inputs, labels in blocks:
        aligned_end = len(labels) - len(labels) % _MATMUL_BATCH_ROWS
        for start, end in pairwise(
            sorted({*range(0, aligned_end, _SLICE_ROWS), aligned_end, len(labels)})
        ):
            batch_size = min(end - start, _MATMUL_BATCH_ROWS)
            stacked_inputs = (
                inputs[:, start:end].reshape(len(inputs), -1, batch_size).swapaxes(0, 1)
            )
            yield stacked_inputs, labels[start:end].reshape(-1, 1, batch_size)


def _unpack_layer_weights(
    weights: np.ndarray, layers: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    parts = np.split(
        weights,
        np.cumsum([(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layers)]),
    )
    return [
        (part[:-fan_out].reshape(-1, fan_out), part[-fan_out:])
        for part, fan_out in zip(parts, layers[1:])
    ]
