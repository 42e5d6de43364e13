"""Multiple instance classifier that learns instance attention weights from bag-level labels.

Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018).
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

_N_HIDDEN, _N_ATTENTION = 24, 12
_BAGS_PER_STEP = 96
_LEARNING_RATE = 0.02


class ForwardPass(NamedTuple):
    """Forward pass activations. `pooled` and `scores` are per bag; the rest are per instance."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Gated attention model parameters.

    An instance x is encoded as h = tanh(x @ encoder + encoder_bias). Its weight is the softmax
    over its bag of (tanh(h @ content) * sigmoid(h @ gate)) @ attention. The bag's score is
    sigmoid(pooled @ head + head_bias), where pooled is the weighted sum of h.
    """

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Score bags from their concatenated instances. Every bag must be non-empty."""
        bag_ids = lengths_to_row_indices(bag_sizes)
        starts = lengths_to_offsets(bag_sizes)[:-1]
        hidden, content, gate, logits = self._encode(instances)
        weights = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        weights /= np.add.reduceat(weights, starts)[bag_ids]
        pooled = np.add.reduceat(weights[:, None] * hidden, starts)
        scores = _sigmoid(pooled @ self.head + self.head_bias)
        return ForwardPass(hidden, content, gate, weights, pooled, scores)

    def forward_in_pieces(
        self, chunks: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `scores` and `weights` for a single bag whose instances are streamed in chunks."""
        all_logits, maxima, weighted_sums = [], [], []
        for instances in chunks:
            hidden, _, _, logits = self._encode(instances)
            all_logits.append(logits)
            maxima.append(logits.max())
            weighted_sums.append(np.exp(logits - maxima[-1]) @ hidden)
        weights = np.exp(np.concatenate(all_logits) - max(maxima))
        pooled = (
            np.exp(np.array([maxima]) - max(maxima))
            @ np.array(weighted_sums)
            / weights.sum()
        )
        return _sigmoid(pooled @ self.head + self.head_bias), weights / weights.sum()

    def _encode(self, instances: np.ndarray) -> tuple[np.ndarray, ...]:
        hidden = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)
        return hidden, content, gate, (content * gate) @ self.attention

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        bag_ids = lengths_to_row_indices(bag_sizes)
        hidden, content, gate, weights, pooled, scores = self.forward(
            instances, bag_sizes
        )
        errors = (scores - labels) / len(labels)
        grad_logits = (
            errors[bag_ids] * weights * ((hidden - pooled[bag_ids]) @ self.head)
        )
        grad_gated = np.outer(grad_logits, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_hidden = np.outer(errors[bag_ids] * weights, self.head)
        grad_hidden += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoded = grad_hidden * (1 - hidden**2)
        return GatedAttention(
            encoder=instances.T @ grad_encoded,
            encoder_bias=grad_encoded.sum(axis=0),
            content=hidden.T @ grad_content,
            gate=hidden.T @ grad_gate,
            attention=(content * gate).T @ grad_logits,
            head=pooled.T @ errors,
            head_bias=errors.sum(keepdims=True),
        )


def init_model(n_features: int, seed: int = 0) -> GatedAttention:
    """Initialize a model with a random encoder and a zero head, so every bag scores 0.5."""
    rng = np.random.RandomState(seed)
    return GatedAttention(
        encoder=rng.normal(0, n_features**-0.5, (n_features, _N_HIDDEN)),
        encoder_bias=np.zeros(_N_HIDDEN),
        content=rng.normal(0, _N_HIDDEN**-0.5, (_N_HIDDEN, _N_ATTENTION)),
        gate=rng.normal(0, _N_HIDDEN**-0.5, (_N_HIDDEN, _N_ATTENTION)),
        attention=np.zeros(_N_ATTENTION),
        head=np.zeros(_N_HIDDEN),
        head_bias=np.zeros(1),
    )


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    seed: int = 0,
) -> GatedAttention:
    """Train with mini-batch Adam. The L2 penalty on encoder and head is stronger with fewer bags."""
    model = init_model(instances.shape[1], seed)
    rng = np.random.RandomState(seed)
    feature_mean = instances.mean(axis=0, dtype=float)
    offsets = lengths_to_offsets(bag_sizes)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        bag_ids = rng.randint(len(labels), size=_BAGS_PER_STEP)
        batch = (
            instances[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])]
            - feature_mean
        )
        grads = model.gradient(batch, bag_sizes[bag_ids], labels[bag_ids])
        grads.encoder[:] += model.encoder / len(labels)
        grads.head[:] += model.head / len(labels)
        lr = _LEARNING_RATE * (1 - step / (n_steps + 1))
        for param, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model._replace(
        encoder_bias=model.encoder_bias - feature_mean @ model.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (np.tanh(values / 2) + 1) / 2
