"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous range of rows in an instance matrix, and only bags have labels. The network encodes each
instance, weights the instances in a bag by a softmax of gated scores, and classifies their weighted mean.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from ratingloom.llm.words import offsets
from ratingloom.operators.arrays import concatenated_ranges

_HIDDEN_DIM = 32
_ATTENTION_DIM = 16
_BAGS_PER_BATCH = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_MIN_SCALE = 0.1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Activations(NamedTuple):
    """Forward-pass activations; ``pooled`` and ``scores`` have one row per bag, the others one per instance."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention network with named ``weights``; ``centre`` and ``scale`` standardise its inputs."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> Self:
        """Minimise bag-level cross-entropy with Adam. With no training bags, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        input_dim = instances.shape[1]
        shapes = {
            "encoder": (input_dim, _HIDDEN_DIM),
            "content": (_HIDDEN_DIM, _ATTENTION_DIM),
            "gate": (_HIDDEN_DIM, _ATTENTION_DIM),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "offset": np.zeros(_HIDDEN_DIM),
            "attention": np.zeros(_ATTENTION_DIM),
        }
        weights |= {"classifier": np.zeros(_HIDDEN_DIM), "bias": np.zeros(1)}
        if not len(bag_sizes):
            return cls(weights, np.zeros(input_dim), np.ones(input_dim))

        scale = np.maximum(instances.std(axis=0), _MIN_SCALE)
        network = cls(weights, instances.mean(axis=0, dtype=float), scale.astype(float))
        starts = offsets(bag_sizes)
        first_moment = dict.fromkeys(weights, 0.0)
        second_moment = dict.fromkeys(weights, 0.0)
        for step in range(1, steps + 1):
            bag_indices = rng.choice(
                len(bag_sizes), min(_BAGS_PER_BATCH, len(bag_sizes)), replace=False
            )
            batch = instances[
                concatenated_ranges(starts[bag_indices], bag_sizes[bag_indices])
            ]
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, gradient in network.gradients(
                batch, bag_sizes[bag_indices], labels[bag_indices]
            ).items():
                gradient = gradient + _WEIGHT_DECAY * weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return network

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Run a forward pass over the bags defined by ``bag_sizes``. Every bag must be non-empty."""
        weights = self.weights
        starts = offsets(bag_sizes)[:-1]
        inputs = (instances - self.centre) / self.scale
        encoded = np.tanh(inputs @ weights["encoder"] + weights["offset"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        attention = np.exp(
            energy - np.repeat(np.maximum.reduceat(energy, starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["classifier"] + weights["bias"])
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level cross-entropy with respect to each weight."""
        weights = self.weights
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(
            instances, bag_sizes
        )
        grad_logit = (scores - labels) / len(bag_sizes)
        grad_instance = np.repeat(grad_logit, bag_sizes) * attention
        grad_energy = grad_instance * (
            (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ weights["classifier"]
        )
        grad_product = np.outer(grad_energy, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(grad_instance, weights["classifier"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return {
            "encoder": inputs.T @ grad_preactivation,
            "offset": grad_preactivation.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": (content * gate).T @ grad_energy,
            "classifier": pooled.T @ grad_logit,
            "bias": grad_logit.sum(keepdims=True),
        }
