"""A linear-chain conditional random field that labels lines as content (0) or boilerplate (1).

A label sequence's score is the sum of its emission scores and the transition scores between
adjacent lines (Lafferty, McCallum and Pereira, 2001). Content is the reference label, with its
emission score fixed at 0.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# A line gets its own indicator feature if it occurs at least this often in the training data.
MIN_LINE_OCCURRENCES = 3

_STEPS, _STEP_SIZE, _PENALTY = 120, 0.25, 0.1
_MAX_TRAINING_CHAIN_LENGTH = 24


@dataclass(frozen=True)
class LineCrf:
    """Fitted weights for dense features, `known_lines` (sorted hashes) and label transitions."""

    weights: np.ndarray
    bias: float
    known_lines: np.ndarray
    known_weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each line's emission score for the boilerplate label."""
        line_weights = np.append(self.known_weights, 0.0)[
            _lookup_hash_indices(self.known_lines, hashes)
        ]
        return features @ self.weights + self.bias + line_weights

    def decode(
        self, features: np.ndarray, hashes: np.ndarray, doc_offsets: np.ndarray
    ) -> np.ndarray:
        """Viterbi-decode each document and return a boolean mask of the boilerplate lines."""
        emissions = self.emissions(features, hashes).tolist()
        transitions = self.transitions.tolist()
        labels = []
        for start, end in pairwise(doc_offsets.tolist()):
            labels += viterbi(emissions[start:end], transitions)
        return np.array(labels, bool)


def viterbi(emissions: list[float], transitions: list[list[float]]) -> list[bool]:
    """Return the highest-scoring label sequence, breaking ties in favor of content."""
    if not emissions:
        return []
    (stay_content, enter_boilerplate), (leave_boilerplate, stay_boilerplate) = (
        transitions
    )
    content_score = 0.0
    boilerplate_score = emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        to_content = content_score + stay_content, boilerplate_score + leave_boilerplate
        to_boilerplate = (
            content_score + enter_boilerplate,
            boilerplate_score + stay_boilerplate,
        )
        backpointers.append(
            (to_content[1] > to_content[0], to_boilerplate[1] > to_boilerplate[0])
        )
        content_score = max(to_content)
        boilerplate_score = max(to_boilerplate) + emission
    labels = [boilerplate_score > content_score]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]


def fit_line_crf(
    features: np.ndarray,
    hashes: np.ndarray,
    labels: np.ndarray,
    doc_offsets: np.ndarray,
) -> LineCrf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of `labels`.

    Long documents are split into shorter chains so that forward-backward can be vectorized across
    all chains. Empty input yields all-zero weights.
    """
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    known_lines = unique_hashes[counts >= MIN_LINE_OCCURRENCES]
    if not len(labels):
        return LineCrf(
            np.zeros(features.shape[1]), 0.0, known_lines, np.zeros(0), np.zeros((2, 2))
        )

    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    known_idx, labels = _lookup_hash_indices(known_lines, hashes), labels.astype(int)
    doc_positions = np.arange(len(labels)) - np.repeat(
        doc_offsets[:-1], np.diff(doc_offsets)
    )
    chain_positions = doc_positions % _MAX_TRAINING_CHAIN_LENGTH
    successor_idx = np.flatnonzero(chain_positions)
    observed_counts = np.bincount(
        2 * labels[successor_idx - 1] + labels[successor_idx], minlength=4
    )
    split_points = [design.shape[1], -4]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        """Return the loss gradient: expected minus observed feature counts, plus the L2 term."""
        dense_weights, line_weights, transitions = np.split(params, split_points)
        emissions = design @ dense_weights + np.append(line_weights, 0.0)[known_idx]
        marginals, expected_counts = forward_backward(
            emissions, transitions.reshape(2, 2), chain_positions
        )
        residuals = marginals - labels
        line_grad = np.bincount(known_idx, residuals, len(line_weights) + 1)[:-1]
        transition_grad = expected_counts.ravel() - observed_counts
        return (
            np.concatenate([residuals @ design, line_grad, transition_grad])
            + _PENALTY * params
        )

    dense_weights, line_weights, transitions = np.split(
        _minimize_adam(compute_gradient, design.shape[1] + len(known_lines) + 4),
        split_points,
    )
    weights = dense_weights[:-1] / std
    bias = float(dense_weights[-1] - mean @ weights)
    return LineCrf(weights, bias, known_lines, line_weights, transitions.reshape(2, 2))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, chain_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of boilerplate and the expected transition counts.

    `chain_positions` holds each line's zero-based position in its chain.
    """

    def normalize(scores: np.ndarray) -> np.ndarray:
        return scores / (scores[:, :1] + scores[:, 1:])

    unary = np.column_stack(
        [np.ones(len(emissions)), np.exp(np.clip(emissions, -50, 50))]
    )
    pair_potentials = np.exp(transitions)
    forward = normalize(unary)
    backward = np.ones_like(unary)
    idx_by_step = [
        np.flatnonzero(chain_positions == step)
        for step in range(1, chain_positions.max() + 1)
    ]
    for idx in idx_by_step:
        forward[idx] = normalize((forward[idx - 1] @ pair_potentials) * unary[idx])
    for idx in reversed(idx_by_step):
        backward[idx - 1] = normalize((backward[idx] * unary[idx]) @ pair_potentials.T)
    successor_idx = np.flatnonzero(chain_positions)
    left_messages = forward[successor_idx - 1]
    right_messages = (backward * unary)[successor_idx]
    right_messages /= ((left_messages @ pair_potentials) * right_messages).sum(
        axis=1, keepdims=True
    )
    return (
        normalize(forward * backward)[:, 1],
        (left_messages.T @ right_messages) * pair_potentials,
    )


def _minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_params: int
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with zero initialization and linear learning rate decay."""
    params, first_moment, second_moment = np.zeros((3, n_params))
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params -= _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction
    return params


def _lookup_hash_indices(known_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in the sorted `known_hashes`, or `len(known_hashes)` if absent."""
    idx = np.searchsorted(known_hashes, hashes)
    return np.where(
        np.append(known_hashes, np.uint64(0))[idx] == hashes, idx, len(known_hashes)
    )
