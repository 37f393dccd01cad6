"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

The score of a labelling is the sum of the emission scores at positions labelled 1, plus `agreement`
for each adjacent pair with the same label. A position's emission score is linear in the features of
the current, previous and next positions.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    weights: np.ndarray
    bias: float
    agreement: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return P(label = 1) at each position of the sequences delimited by `offsets`."""
        emissions = (_with_neighbour_features(features, offsets) * self.weights).sum(
            axis=1
        ) + self.bias
        forward, backward = _forward_backward(emissions, self.agreement, offsets)
        return _sigmoid(forward + backward - emissions)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate current, previous and next features, with edge padding at sequence boundaries."""
    positions = np.arange(len(features))
    lengths = np.diff(offsets)
    prev_idx = np.maximum(positions - 1, np.repeat(offsets[:-1], lengths))
    next_idx = np.minimum(positions + 1, np.repeat(offsets[1:] - 1, lengths))
    return np.hstack(
        [features, features[prev_idx], features[next_idx]], dtype=np.float64
    )


def _forward_backward(
    emissions: np.ndarray, agreement: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's forward and backward log odds, both including its own emission score.

    The backward pass is a forward pass over the reversed sequences, so both run in a single loop.
    """
    count = len(emissions)
    lengths = np.tile(np.diff(offsets), 2)
    log_odds = np.concatenate([emissions, emissions[::-1]])
    longest_first = np.argsort(-lengths)
    starts = np.concatenate([offsets[:-1], 2 * count - offsets[1:]])[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    for step, n_active in enumerate(active_counts.tolist()):
        positions = starts[:n_active] + step
        prev = log_odds[positions]
        log_odds[positions + 1] += np.logaddexp(prev + agreement, 0) - np.logaddexp(
            prev, agreement
        )
    return log_odds[:count], log_odds[count:][::-1]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search.

    `objective` must return both its value and its gradient.
    """
    history = deque(maxlen=12)
    value, gradient = objective(point)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (expected_decrease := -gradient @ direction) > 1e-6 * max(value, 1):
            next_value, next_gradient = objective(point + direction)
            if next_value <= value - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        history.append((direction, next_gradient - gradient))
        point = point + direction
        value = next_value
        gradient = next_gradient
    return point


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    ridge: float = 1.0,
    prior_bias: float = 0.0,
    max_iter: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood. Every sequence must be non-empty.

    `ridge` is the L2 regularisation strength, shrinking the weights towards 0 and the bias towards
    `prior_bias`. If there are no labels, the model consists of `prior_bias` alone.
    """
    inputs = _with_neighbour_features(features, offsets)
    if not len(labels):
        return LinearChainCRF(np.zeros(inputs.shape[1]), prior_bias, 0.0)
    mean = inputs.mean(axis=0)
    scale = np.maximum(inputs.std(axis=0), 0.1)
    inputs = np.column_stack([(inputs - mean) / scale, np.ones(len(labels))])
    prior = np.concatenate([np.zeros(len(mean)), [prior_bias, 0.0]])
    last = offsets[1:] - 1
    edge_starts = np.delete(np.arange(len(labels)), last)
    n_agree = np.count_nonzero(labels[edge_starts] == labels[edge_starts + 1])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = inputs @ parameters[:-1]
        agreement = parameters[-1]
        forward, backward = _forward_backward(emissions, agreement, offsets)
        left = forward[edge_starts]
        right = backward[edge_starts + 1]
        log_partition = (
            np.logaddexp(left, agreement).sum() + np.logaddexp(forward[last], 0).sum()
        )
        p_agree = _sigmoid(
            agreement + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        errors = _sigmoid(forward + backward - emissions) - labels
        delta = parameters - prior
        value = (
            log_partition
            - emissions @ labels
            - agreement * n_agree
            + ridge * delta @ delta / 2
        )
        return (
            value,
            np.append(errors @ inputs, p_agree.sum() - n_agree) + ridge * delta,
        )

    parameters = _minimize_lbfgs(loss_and_gradient, prior, max_iter)
    weights = parameters[:-2] / scale
    return LinearChainCRF(
        weights, float(parameters[-2] - mean @ weights), float(parameters[-1])
    )
