"""Gated attention pooling (Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018).

An instance x is encoded as h = tanh(Ex + e). Its attention weight is the per-bag softmax of w^T(tanh(Vh) * sigmoid(Uh)),
and the bag's score is a logistic function of the weighted sum of the encodings. Only bags have labels.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

Weights = dict[str, np.ndarray]

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999


@dataclass(frozen=True)
class Bags:
    """A feature matrix with one row per instance, plus bag offsets. Bags must be non-empty."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return type(self)(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and AdamW training hyperparameters.

    For very large bags, the step count is reduced to cap the total instances processed at about `max_instances`.
    """

    hidden_size: int = 32
    attention_size: int = 16
    steps: int = 1200
    batch_size: int = 48
    max_instances: int = 1_500_000
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


class ForwardPass:
    """A forward pass over a batch of bags, exposing per-instance `attention` and per-bag `scores`."""

    def __init__(self, weights: Weights, bags: Bags):
        self._weights = weights
        self._bag = parent_indices(bags.offsets)
        starts = bags.offsets[:-1]
        self._features = bags.features.astype(np.float64, copy=False)
        self._hidden = np.tanh(
            self._features @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content, self._gate = np.tanh(
            self._hidden @ weights["content"]
        ), _sigmoid(self._hidden @ weights["gate"])
        logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[self._bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._hidden, starts)
        self.scores = _sigmoid(self._pooled @ weights["head"] + weights["head_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean bag-level cross-entropy loss with respect to each weight."""
        weights = self._weights
        hidden = self._hidden
        content = self._content
        gate = self._gate
        d_bag_logit = (self.scores - labels) / len(labels)
        d_instance = d_bag_logit[self._bag] * self.attention
        d_attention_logit = d_instance * (
            (hidden - self._pooled[self._bag]) @ weights["head"]
        )
        d_product = np.outer(d_attention_logit, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_hidden_via_attention = (
            d_content @ weights["content"].T + d_gate @ weights["gate"].T
        )
        d_encoding = (
            np.outer(d_instance, weights["head"]) + d_hidden_via_attention
        ) * (1 - hidden**2)
        return {
            "encoder": self._features.T @ d_encoding,
            "encoder_bias": d_encoding.sum(axis=0),
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "attention": d_attention_logit @ (content * gate),
            "head": d_bag_logit @ self._pooled,
            "head_bias": d_bag_logit.sum(keepdims=True),
        }


def fit(bags: Bags, labels: np.ndarray, training: TrainingConfig) -> Weights:
    """Train the weights on binary bag labels. With no bags, the untrained network scores every input 0.5."""
    rng = np.random.default_rng(training.seed)
    weights = _initial_weights(bags.features.shape[1], training, rng)
    if not len(labels):
        return weights
    batch_size = min(training.batch_size, len(labels))
    steps = min(
        training.steps,
        math.ceil(
            training.max_instances * len(labels) / (batch_size * len(bags.features))
        ),
    )
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch_indices = rng.choice(len(labels), batch_size, replace=False)
        learning_rate = training.learning_rate * (1 - (step - 1) / steps)
        for name, gradient in (
            ForwardPass(weights, bags.take(batch_indices))
            .gradients(labels[batch_indices])
            .items()
        ):
            exp_avg[name] = _MOMENTUM * exp_avg[name] + (1 - _MOMENTUM) * gradient
            exp_avg_sq[name] = (
                _SCALE_MOMENTUM * exp_avg_sq[name] + (1 - _SCALE_MOMENTUM) * gradient**2
            )
            mean = exp_avg[name] / (1 - _MOMENTUM**step)
            rms = np.sqrt(exp_avg_sq[name] / (1 - _SCALE_MOMENTUM**step))
            weights[name] -= learning_rate * (
                mean / (rms + 1e-8) + training.weight_decay * weights[name]
            )
    return weights


def _initial_weights(
    feature_count: int, training: TrainingConfig, rng: np.random.Generator
) -> Weights:
    hidden_size = training.hidden_size
    attention_size = training.attention_size
    shapes = {
        "encoder": (feature_count, hidden_size),
        "content": (hidden_size, attention_size),
        "gate": (hidden_size, attention_size),
        "attention": (attention_size,),
    }
    random_weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return random_weights | {
        "encoder_bias": np.zeros(hidden_size),
        "head": np.zeros(hidden_size),
        "head_bias": np.zeros(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
