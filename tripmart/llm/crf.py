"""A binary linear-chain conditional random field (CRF), vectorised over a batch of chains."""

from dataclasses import dataclass

import numpy as np

_STEPS = 250
_LEARNING_RATE = 0.1
_ADAM_BETAS = 0.9, 0.99


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _pass_messages(
    emissions: np.ndarray,
    coupling: float,
    starts: np.ndarray,
    ends: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return each node's incoming message as log odds, propagating from ``starts`` to ``ends``."""
    messages = np.zeros(len(emissions))
    positions = starts
    while (active := (ends - positions) * step > 0).any():
        positions, ends = positions[active], ends[active]
        belief = emissions[positions] + messages[positions]
        positions = positions + step
        messages[positions] = np.logaddexp(belief + coupling, 0) - np.logaddexp(
            belief, coupling
        )
    return messages


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores ``features @ weights`` for each node labelled 1, plus ``coupling`` for
    each adjacent pair with equal labels. Chain i spans nodes ``offsets[i]:offsets[i + 1]``.
    """

    weights: np.ndarray
    coupling: float

    def _forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        emissions = features @ self.weights
        starts = offsets[:-1]
        ends = offsets[1:] - 1
        forward = _pass_messages(emissions, self.coupling, starts, ends, 1)
        return [
            forward,
            emissions,
            _pass_messages(emissions, self.coupling, ends, starts, -1),
        ]

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each node's marginal probability of label 1, given its whole chain."""
        return sigmoid(sum(self._forward_backward(features, offsets)))

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient with respect to ``[*weights, coupling]``."""
        forward, emissions, backward = self._forward_backward(features, offsets)
        weight_grad = (labels - sigmoid(forward + emissions + backward)) @ features

        left = (forward + emissions)[:-1]
        right = (emissions + backward)[1:]
        p_equal = sigmoid(
            self.coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        pair_residuals = (labels[:-1] == labels[1:]) - p_equal
        in_same_chain = ~np.isin(np.arange(1, len(labels)), offsets)
        return np.append(weight_grad, pair_residuals[in_same_chain].sum())


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Maximise the L2-regularised log likelihood with Adam. Feature 0 must be the constant 1."""
    n_features = features.shape[1]
    if not len(labels):
        return LinearChainCRF(np.zeros(n_features), 0.0)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    mean[0], std[0] = 0, 1
    scaled = (features - mean) / std

    theta, first_moment, second_moment = np.zeros((3, n_features + 1))
    for step in range(1, _STEPS + 1):
        grad = (
            LinearChainCRF(theta[:-1], theta[-1]).gradient(scaled, offsets, labels)
            - l2_penalty * theta
        )
        first_moment += (1 - _ADAM_BETAS[0]) * (grad - first_moment)
        second_moment += (1 - _ADAM_BETAS[1]) * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-8
        learning_rate = _LEARNING_RATE * (1 - step / (_STEPS + 1))
        theta += learning_rate * first_moment / (1 - _ADAM_BETAS[0] ** step) / scale

    weights = theta[:-1] / std
    weights[0] -= weights @ mean
    return LinearChainCRF(weights, float(theta[-1]))
