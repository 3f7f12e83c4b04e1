"""A linear-chain conditional random field with the labels good and bad (Lafferty et al., 2001).

The lines of all chains are concatenated, and ``offsets`` marks the start of each chain. With two
labels, each forward or backward message is a scalar: the log odds of good versus bad.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Knots of the piecewise-linear feature expansion, so both low and high values can indicate a bad line.
_KNOTS = np.array([0, 0.05, 0.15, 0.3, 0.5, 0.75])
# Log odds that a line is good in the absence of training data.
_PRIOR_ODDS = 2.0
_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class LineCrf:
    """CRF parameters: line and neighbour feature ``weights``, a ``bias``, and a same-label ``coupling``."""

    weights: np.ndarray
    bias: float
    coupling: float

    def good_chances(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        emissions = _design_matrix(features, offsets) @ self.weights + self.bias
        forward, backward = forward_backward(emissions, self.coupling, offsets)
        return _sigmoid(forward + backward - emissions)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    steps: int,
) -> LineCrf:
    """Maximise the conditional log-likelihood, with an L2 term of weight ``penalty`` / 2 around the prior."""
    design = _design_matrix(features, offsets)
    transitions = np.flatnonzero(_has_successor(offsets))
    agreements = np.sum(labels[transitions] == labels[transitions + 1])
    prior = np.append(np.zeros(design.shape[1]), [_PRIOR_ODDS, 0])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = design @ params[:-2] + params[-2]
        coupling = params[-1]
        forward, backward = forward_backward(emissions, coupling, offsets)
        log_partition = np.logaddexp(forward, coupling * _has_successor(offsets)).sum()
        left = forward[transitions]
        right = backward[transitions + 1]
        p_agree = _sigmoid(
            coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        errors = _sigmoid(forward + backward - emissions) - labels
        delta = params - prior
        loss = (
            log_partition
            - emissions @ labels
            - coupling * agreements
            + penalty / 2 * delta @ delta
        )
        return (
            loss,
            np.append(errors @ design, [errors.sum(), p_agree.sum() - agreements])
            + penalty * delta,
        )

    best_params = _minimise_lbfgs(loss_and_grad, prior, steps)
    return LineCrf(best_params[:-2], *best_params[-2:])


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute forward and backward log odds for all chains at once. Both include the line's own emission."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )

    def propagate(endpoints: np.ndarray, direction: int) -> np.ndarray:
        log_odds = emissions.copy()
        indices = endpoints[longest_first]
        for num_active in active_counts:
            previous = log_odds[indices[:num_active]]
            indices = indices[:num_active] + direction
            log_odds[indices] += np.logaddexp(0, previous + coupling) - np.logaddexp(
                coupling, previous
            )
        return log_odds

    return propagate(offsets[:-1], 1), propagate(offsets[1:] - 1, -1)


def _design_matrix(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack each line's hinge features with its neighbours' raw features, using its own at chain ends."""
    indices = np.arange(len(features))
    has_next = _has_successor(offsets)
    hinge_features = [np.maximum(features - knot, 0) for knot in _KNOTS]
    return np.hstack(
        [
            *hinge_features,
            features[indices - np.roll(has_next, 1)],
            features[indices + has_next],
        ]
    )


def _has_successor(offsets: np.ndarray) -> np.ndarray:
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask[1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using limited-memory BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction = direction * (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / max(np.linalg.norm(grad), 1)
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -grad @ direction < 1e-9 * max(loss, 1):
            break
        while (trial := loss_and_grad(params + direction))[
            0
        ] > loss + 1e-4 * grad @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - grad))
        params, (loss, grad) = params + direction, trial
    return params
