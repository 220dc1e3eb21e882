"""Gated attention pooling, which learns to classify bags of instances from bag-level labels.

See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018. Bags are passed as one array of
concatenated instance rows, along with the ``sizes`` of the bags. Bags must not be empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortkit.llm.descent import Adam, sigmoid
from cohortkit.llm.words import counts_to_offsets, concat_ranges


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance, and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """An instance encoder, followed by gated attention pooling and a logistic output layer."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_dim: int, hidden: int = 32, attention: int = 16, seed: int = 0
    ) -> GatedAttention:
        """Create an untrained network that predicts 0.5 for every bag."""
        rng = np.random.default_rng(seed)
        random_shapes = {
            "encode": (input_dim, hidden),
            "content": (hidden, attention),
            "gate": (hidden, attention),
        }
        zero_shapes = {
            "encode_bias": hidden,
            "attend": attention,
            "output": hidden,
            "output_bias": 1,
        }
        weights = {
            name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
            for name, shape in random_shapes.items()
        }
        return cls(
            weights | {name: np.zeros(size) for name, size in zero_shapes.items()}
        )

    def forward(self, instances: np.ndarray, sizes: np.ndarray) -> Activations:
        """Run the forward pass. Attention weights sum to 1 within each bag."""
        weights = self.weights
        offsets = counts_to_offsets(sizes)[:-1]
        encoded = np.tanh(instances @ weights["encode"] + weights["encode_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attend"]
        attention = np.exp(logits - np.maximum.reduceat(logits, offsets).repeat(sizes))
        attention /= np.add.reduceat(attention, offsets).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        probability = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(encoded, content, gate, attention, pooled, probability)

    def gradients(
        self, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the bags' mean log loss with respect to each weight."""
        weights = self.weights
        encoded, content, gate, attention, pooled, probability = self.forward(
            instances, sizes
        )
        error = (probability - labels) / len(labels)
        instance_error = error.repeat(sizes) * attention
        grad_logits = instance_error * (
            encoded @ weights["output"] - (pooled @ weights["output"]).repeat(sizes)
        )
        grad_product = np.outer(grad_logits, weights["attend"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(instance_error, weights["output"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - encoded**2
        return {
            "encode": instances.T @ grad_encoded,
            "encode_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attend": grad_logits @ (content * gate),
            "output": error @ pooled,
            "output_bias": error.sum(keepdims=True),
        }

    def train(
        self,
        instances: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch_size: int = 48,
        seed: int = 0,
    ) -> None:
        """Run ``steps`` Adam updates on random mini-batches of bags."""
        rng = np.random.default_rng(seed)
        offsets = counts_to_offsets(sizes)
        optimiser = Adam(self.weights, rate=0.01, decay=0.1)
        for _ in range(steps):
            idx = rng.integers(len(sizes), size=batch_size)
            optimiser.step(
                self.gradients(
                    instances[concat_ranges(offsets[idx], sizes[idx])],
                    sizes[idx],
                    labels[idx],
                )
            )
