"""A linear-chain conditional random field (CRF) with binary labels, where each item is a set of named features.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence as the feature ``weights`` of its true items plus ``transitions[label][next label]``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to false."""
        (t00, t01), (t10, t11) = self.transitions
        emissions = [
            sum(self.weights.get(feature, 0.0) for feature in item) for item in chain
        ]
        if not emissions:
            return []
        score0 = 0.0
        score1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (score1 + t10 > score0 + t00, score1 + t11 > score0 + t01)
            )
            score0, score1 = (
                max(score0 + t00, score1 + t10),
                max(score0 + t01, score1 + t11) + emission,
            )
        labels = [score1 > score0]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    penalty: float = 0.5,
    steps: int = 200,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the conditional log-likelihood with an L2 ``penalty``, using full-batch Adam."""
    items = [item for chain in chains for item in chain]
    if not items:
        raise ValueError("There is nothing labelled to learn from.")
    feature_names, feature_indices = np.unique(
        [feature for item in items for feature in item], return_inverse=True
    )
    item_indices = np.repeat(np.arange(len(items)), [len(item) for item in items])
    targets = np.array([label for chain in labels for label in chain], int)
    positions = np.array([pos for chain in chains for pos in range(len(chain))])
    non_initial = np.flatnonzero(positions)
    observed_transitions = np.bincount(
        2 * targets[non_initial - 1] + targets[non_initial], minlength=4
    )
    timesteps = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )[1:]

    params, first_moment, second_moment = np.zeros((3, len(feature_names) + 4))
    for step in range(1, steps + 1):
        emissions = np.bincount(item_indices, params[feature_indices], len(items))
        marginals, expected_transitions = _forward_backward(
            emissions, params[-4:].reshape(2, 2), timesteps, non_initial
        )
        feature_gradient = np.bincount(
            feature_indices, (targets - marginals)[item_indices], len(feature_names)
        )
        gradient = (
            np.append(feature_gradient, observed_transitions - expected_transitions)
            - penalty * params
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params += (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
    return LinearChainCRF(
        dict(zip(feature_names.tolist(), params.tolist())),
        params[-4:].reshape(2, 2).tolist(),
    )


def _forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    timesteps: Sequence[np.ndarray],
    non_initial: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of being true and the expected count of each transition.

    ``timesteps`` holds the indices of every chain's second item, then every third item, and so on.
    ``non_initial`` holds all of these indices.
    """
    unary = np.column_stack([np.zeros(len(emissions)), emissions])
    forward = unary.copy()
    backward = np.zeros_like(unary)
    for idx in timesteps:
        forward[idx] += np.logaddexp.reduce(
            forward[idx - 1, :, None] + transitions, axis=1
        )
    for idx in reversed(timesteps):
        backward[idx - 1] = np.logaddexp.reduce(
            transitions + (unary[idx] + backward[idx])[:, None, :], axis=2
        )
    log_z = np.logaddexp.reduce(forward + backward, axis=1)
    log_pairwise = (
        forward[non_initial - 1, :, None]
        + transitions
        + (unary + backward - log_z[:, None])[non_initial, None, :]
    )
    return (
        np.exp(forward[:, 1] + backward[:, 1] - log_z),
        np.exp(log_pairwise).sum(axis=0).ravel(),
    )
