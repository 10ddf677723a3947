"""A multiple instance learning classifier with gated attention pooling.

Follows Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018). Only
bags have labels; instance attention weights are learned jointly with the rest of the model.
"""

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from acrewatt.llm.batches import counts_to_offsets, ragged_indices

# Lower bound on the standard deviation, so standardization does not over-amplify near-constant features.
_MIN_STD = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and hyperparameters for the AdamW optimizer (Adam with decoupled weight decay).

    To bound the cost of each step, bags larger than `instances_per_bag` are subsampled to that size,
    taking evenly spaced instances from a random offset.
    """

    hidden: int = 32
    attention: int = 16
    steps: int = 1200
    bags_per_step: int = 64
    instances_per_bag: int = 64
    learning_rate: float = 0.004
    weight_decay: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention network. Takes concatenated instance features and each bag's instance count (at least 1)."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, counts: np.ndarray) -> SimpleNamespace:
        """Return each bag's `probability`, each instance's `attention` weight and the intermediate activations."""
        w = self.weights
        starts = counts_to_offsets(counts)[:-1]
        bag_idx = ragged_indices(counts)[0]
        inputs = (features - self.centre) / self.spread
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = _sigmoid(encoded @ w["gate"])
        scores = (content * gate) @ w["appeal"]
        attention = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_idx])
        attention /= np.add.reduceat(attention, starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return SimpleNamespace(
            probability=_sigmoid(pooled @ w["output"] + w["output_bias"]),
            attention=attention,
            bag=bag_idx,
            inputs=inputs,
            encoded=encoded,
            content=content,
            gate=gate,
            pooled=pooled,
        )

    def gradients(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss over bags with respect to each weight."""
        w = self.weights
        cache = self.forward(features, counts)
        d_logits = (cache.probability - labels) / len(labels)
        weighted_error = d_logits[cache.bag] * cache.attention
        d_scores = weighted_error * (
            (cache.encoded - cache.pooled[cache.bag]) @ w["output"]
        )
        d_tanh = np.outer(d_scores, w["appeal"]) * cache.gate
        d_content = d_tanh * (1 - cache.content**2)
        d_gate = d_tanh * cache.content * (1 - cache.gate)
        d_encoded = (
            np.outer(weighted_error, w["output"])
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        )
        d_encoder = d_encoded * (1 - cache.encoded**2)
        return {
            "encoder": cache.inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": cache.encoded.T @ d_content,
            "gate": cache.encoded.T @ d_gate,
            "appeal": d_scores @ (cache.content * cache.gate),
            "output": d_logits @ cache.pooled,
            "output_bias": d_logits.sum(keepdims=True),
        }


def train(
    features: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> GatedAttention:
    """Fit the network to bags with binary (0 or 1) labels. Training is deterministic."""
    rng = np.random.default_rng(config.seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    weights = {
        "encoder": init_weights(features.shape[1], config.hidden),
        "encoder_bias": np.zeros(config.hidden),
        "content": init_weights(config.hidden, config.attention),
        "gate": init_weights(config.hidden, config.attention),
        "appeal": init_weights(config.attention),
        "output": init_weights(config.hidden),
        "output_bias": np.zeros(1),
    }
    feature_std = np.maximum(features.std(axis=0), _MIN_STD)
    network = GatedAttention(features.mean(axis=0, dtype=float), feature_std, weights)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    starts = counts_to_offsets(counts)
    for step in range(1, config.steps + 1):
        bags = rng.integers(len(labels), size=config.bags_per_step)
        sample_sizes = np.minimum(counts[bags], config.instances_per_bag)
        bag_idx, pos = ragged_indices(sample_sizes)
        pos = (
            pos * counts[bags][bag_idx] + rng.integers(counts[bags])[bag_idx]
        ) // sample_sizes[bag_idx]
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - (step - 1) / config.steps)
        )
        for name, grad in network.gradients(
            features[starts[bags][bag_idx] + pos], sample_sizes, labels[bags]
        ).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
            exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * grad**2
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (
                update + config.weight_decay * weights[name]
            )
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
