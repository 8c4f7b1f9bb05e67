"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a ragged row of feature vectors. Each vector is encoded, a gated attention layer weights the encodings within
their bag, and a logistic unit scores the weighted sum. Only bags have labels.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from stopflow.llm.arrays import Ragged

ENCODING, ATTENTION = 32, 16
BATCH_SIZE = 64
LEARNING_RATE, WEIGHT_DECAY = 0.004, 0.002
# Added to each feature's standard deviation so that standardization does not amplify near-constant features.
MIN_STD = 0.05


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, num_features: int, rng: np.random.Generator) -> "Weights":
        """Initialize random weights with a zeroed output layer, so every bag scores 0.5."""

        def init_layer(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        attention = (
            init_layer(ENCODING, ATTENTION),
            init_layer(ENCODING, ATTENTION),
            init_layer(ATTENTION),
        )
        return cls(
            init_layer(num_features, ENCODING),
            np.zeros(ENCODING),
            *attention,
            np.zeros(ENCODING),
            np.zeros(1)
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([weight.ravel() for weight in self])


class ForwardPass:
    """A forward pass that computes per-bag `scores` and per-instance `attention`. Bags must be non-empty."""

    def __init__(self, weights: Weights, bags: Ragged):
        self._weights = weights
        self._features = bags.values
        self._owners = bags.owners()
        bag_starts = bags.offsets[:-1]
        self._encoded = np.tanh(bags.values @ weights.encoder + weights.encoder_bias)
        self._content, self._gate = np.tanh(self._encoded @ weights.content), sigmoid(
            self._encoded @ weights.gate
        )
        energy = self._content * self._gate @ weights.attention
        energy = np.exp(energy - np.maximum.reduceat(energy, bag_starts)[self._owners])
        self.attention = energy / np.add.reduceat(energy, bag_starts)[self._owners]
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bag_starts
        )
        self.scores = sigmoid(self._pooled @ weights.output + weights.output_bias)

    def gradient(self, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy loss with respect to the weights."""
        weights = self._weights
        encoded = self._encoded
        bag_indices = self._owners
        d_logit = (self.scores - labels) / len(labels)
        d_pooled = (d_logit[bag_indices] * self.attention)[:, None] * weights.output
        d_energy = ((encoded - self._pooled[bag_indices]) * d_pooled).sum(axis=1)
        d_gated = d_energy[:, None] * weights.attention
        d_content = d_gated * self._gate * (1 - self._content**2)
        d_gate = d_gated * self._content * self._gate * (1 - self._gate)
        d_encoder = (
            d_pooled + d_content @ weights.content.T + d_gate @ weights.gate.T
        ) * (1 - encoded**2)
        return Weights(
            encoder=self._features.T @ d_encoder,
            encoder_bias=d_encoder.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_energy @ (self._content * self._gate),
            output=d_logit @ self._pooled,
            output_bias=d_logit.sum(keepdims=True),
        )


@dataclass(frozen=True)
class AttentionModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls, mean: np.ndarray, mean_square: np.ndarray, seed: int = 0
    ) -> "AttentionModel":
        """Create a model from the features' first and second moments. It initially scores every bag 0.5."""
        std = np.sqrt(np.maximum(mean_square - mean**2, 0)) + MIN_STD
        return cls(mean, std, Weights.initial(len(mean), np.random.default_rng(seed)))

    def with_weights(self, flat_weights: np.ndarray) -> "AttentionModel":
        """Return a new model with a copy of `flat_weights`, which must be ordered as in `Weights.flat`."""
        parts = np.split(
            flat_weights.copy(),
            np.cumsum([weight.size for weight in self.weights])[:-1],
        )
        reshaped = (
            part.reshape(weight.shape)
            for part, weight in zip(parts, self.weights, strict=True)
        )
        return replace(self, weights=Weights(*reshaped))

    def trained(
        self, bags: Ragged, labels: np.ndarray, steps: int, number: int, passes: int
    ) -> "AttentionModel":
        """Return a copy trained for at least `steps` Adam steps, in whole epochs so every bag is used equally often.

        `number` is the zero-based index of this training pass. The learning rate decays to zero over all `passes`.
        """
        model = self.with_weights(self.weights.flat())
        rng = np.random.default_rng(number)
        batches_per_epoch = math.ceil(len(bags) / BATCH_SIZE)
        permutations = [
            rng.permutation(len(bags))
            for _ in range(math.ceil(steps / batches_per_epoch))
        ]
        batches = [
            batch
            for permutation in permutations
            for batch in np.array_split(permutation, batches_per_epoch)
        ]
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in model.weights
        ]
        for step, batch in enumerate(batches, 1):
            gradients = model.forward(bags.take(batch)).gradient(labels[batch])
            progress = (number + (step - 1) / len(batches)) / passes
            step_size = (
                LEARNING_RATE
                * (1 - progress)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weight, grad, (first_moment, second_moment) in zip(
                model.weights, gradients, moments, strict=True
            ):
                grad += WEIGHT_DECAY * weight
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def forward(self, bags: Ragged) -> ForwardPass:
        return ForwardPass(
            self.weights, Ragged((bags.values - self.mean) / self.spread, bags.offsets)
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
