"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

The score of a label sequence is the sum of the feature weights at every position labelled 1, plus
a transition weight for each pair of adjacent labels.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from limnostar.llm.optimizer import Adam

Features = Sequence[Sequence[str]]
Example = tuple[Features, Sequence[int]]

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.3
_L2 = 0.1
# Longer sequences are split into chunks of this length so that training can be vectorized.
_TRAINING_LENGTH = 24


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with weights keyed by feature name and ``transitions[previous_label][next_label]``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, features: Features) -> list[int]:
        """Return the most likely label sequence using Viterbi. Unknown features are ignored."""
        scores, backpointers = (0.0, 0.0), []
        for position, names in enumerate(features):
            trans_0, trans_1 = self.transitions if position else ((0, 0), (0, 0))
            candidates = [
                (scores[0] + trans_0[label], scores[1] + trans_1[label])
                for label in (0, 1)
            ]
            backpointers.append([from_1 > from_0 for from_0, from_1 in candidates])
            scores = (
                max(candidates[0]),
                max(candidates[1]) + sum(self.weights.get(name, 0) for name in names),
            )

        labels, label = [], scores[1] > scores[0]
        for backpointer in reversed(backpointers):
            labels.append(int(label))
            label = backpointer[labels[-1]]
        return labels[::-1]


def fit_crf(examples: Sequence[Example], prior: Mapping[str, float]) -> ChainCrf:
    """Fit a CRF by maximum likelihood, with L2 regularization towards ``prior`` (0 if absent)."""
    chunks = [
        (
            features[start : start + _TRAINING_LENGTH],
            labels[start : start + _TRAINING_LENGTH],
        )
        for features, labels in examples
        for start in range(0, len(labels), _TRAINING_LENGTH)
    ]
    feature_index = {name: index for index, name in enumerate(prior)}
    targets = np.zeros((len(chunks), _TRAINING_LENGTH, 2))
    flat_positions = []
    feature_ids = []
    for row, (features, labels) in enumerate(chunks):
        targets[row, np.arange(len(labels)), labels] = 1
        for position, names in enumerate(features):
            flat_positions += [row * _TRAINING_LENGTH + position] * len(names)
            feature_ids += [
                feature_index.setdefault(name, len(feature_index)) for name in names
            ]
    flat_positions = np.array(flat_positions, dtype=int)
    feature_ids = np.array(feature_ids, dtype=int)
    mask = targets.any(axis=2)
    observed_pairs = np.einsum("nta,ntb->ab", targets[:, :-1], targets[:, 1:])

    prior_weights = np.array(
        [prior.get(name, 0.0) for name in feature_index], dtype=float
    )
    weights = prior_weights.copy()
    transitions = np.zeros((2, 2))
    optimizer = Adam([weights, transitions])
    for step in range(_TRAINING_STEPS):
        emissions = np.bincount(
            flat_positions, weights[feature_ids], mask.size
        ).reshape(mask.shape)
        marginals, expected_pairs = compute_marginals(emissions, transitions, mask)
        weight_grad = np.bincount(
            feature_ids,
            (marginals - targets[:, :, 1]).ravel()[flat_positions],
            len(weights),
        )
        gradients = [
            weight_grad + _L2 * (weights - prior_weights),
            expected_pairs - observed_pairs + _L2 * transitions,
        ]
        optimizer.descend(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    return ChainCrf(dict(zip(feature_index, weights.tolist())), transitions.tolist())


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability of label 1 at each position and the expected transition counts.

    Runs the forward-backward algorithm on padded sequences; ``mask`` marks the valid positions.
    """
    odds = np.exp(emissions.clip(-50, 50))
    unary = np.stack((np.ones_like(odds), odds), axis=2)
    pairwise = np.exp(transitions)
    forward = unary.copy()
    backward = np.ones_like(unary)
    for position in range(1, emissions.shape[1]):
        forward[:, position] *= (
            _normalize_probabilities(forward[:, position - 1]) @ pairwise
        )
    for position in reversed(range(1, emissions.shape[1])):
        message = (
            _normalize_probabilities(unary[:, position] * backward[:, position])
            @ pairwise.T
        )
        backward[:, position - 1] = np.where(mask[:, position, None], message, 1)

    prefix = forward[:, :-1][mask[:, 1:]]
    suffix = (unary * backward)[:, 1:][mask[:, 1:]]
    normalizers = (prefix @ pairwise * suffix).sum(axis=1, keepdims=True)
    return (
        _normalize_probabilities(forward * backward)[:, :, 1] * mask,
        (prefix / normalizers).T @ suffix * pairwise,
    )


def _normalize_probabilities(values: np.ndarray) -> np.ndarray:
    return values / (values[..., :1] + values[..., 1:])
