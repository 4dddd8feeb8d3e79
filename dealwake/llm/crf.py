"""Binary linear-chain conditional random field (CRF), vectorized across sequences.

The score of a label sequence is the sum of the feature weights of its positive tokens, plus ``coupling`` for each
adjacent positive pair. With two labels this is fully general: the bias absorbs the other transition weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 21

# Placeholder index for features masked by dropout. Its weight stays zero.
_DROPPED_FEATURE = 0

# Clip log odds to this magnitude so that products of odds do not overflow.
_MAX_LOG_ODDS = 30.0


@dataclass
class LinearChainCRF:
    """Binary linear-chain CRF with one entry in ``weights`` per hashed feature."""

    weights: np.ndarray
    bias: float
    coupling: float = 0.0

    def marginals(self, features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of a positive label.

        ``features`` has one row per template and one column per token. ``has_prev`` is false at each sequence start.
        """
        return forward_backward(self.log_odds(features), has_prev, self.coupling)[0]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features).sum(axis=0, dtype=np.float64) + self.bias
        return scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def forward_backward(
    log_odds: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, float]:
    """Return each token's exact marginal and the expected number of adjacent positive pairs.

    Each message is the odds of a token being positive, given the tokens on one side of it.
    """
    unary = np.exp(log_odds)
    transition = np.where(has_prev, np.exp(coupling), 1.0)
    ones = np.ones_like(unary)
    forward = _solve_recurrence(unary * transition, unary, ones, ones)
    backward = _solve_recurrence(
        (unary * np.roll(transition, -1))[::-1], unary[::-1], ones, ones
    )[::-1]
    odds = forward * backward / unary
    pair_weights = forward[:-1] * backward[1:] * transition[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return odds / (1 + odds), float(pair_marginals.sum(where=has_prev[1:]))


def _solve_recurrence(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Compute all terms of ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + d[t])``, starting from zero.

    This is a parallel prefix scan: adjacent steps compose into one, halving the problem at each level. The number
    of array operations is therefore logarithmic in the sequence length.
    """
    if len(a) < 2:
        return b / d
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + d[odd] * d[even])
    terms = np.empty_like(a)
    terms[0] = b[0] / d[0]
    terms[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd] * d[even]) * scale,
        (c[odd] * a[even] + d[odd] * c[even]) * scale,
        np.ones_like(scale),
    )
    prev_terms = terms[1:-1:2]
    terms[2::2] = (a[2::2] * prev_terms + b[2::2]) / (c[2::2] * prev_terms + d[2::2])
    return terms


def fit_crf(
    features: np.ndarray,
    has_prev: np.ndarray,
    labels: np.ndarray,
    *,
    steps: int = 400,
    batch_tokens: int = 16_384,
    learning_rate: float = 0.5,
    dropout: float = 0.2,
) -> LinearChainCRF:
    """Maximize the conditional likelihood of ``labels`` with AdaGrad, cycling through contiguous mini-batches.

    Each step masks a ``dropout`` fraction of the features. Otherwise the model would overfit to the most specific
    features and miss tokens that only have general ones.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if not labels.any():
        return LinearChainCRF(weights, -_MAX_LOG_ODDS)
    model = LinearChainCRF(
        weights, float(np.log(labels.sum() / (len(labels) - labels.sum() + 1)))
    )
    sum_sq = np.ones_like(weights)
    shared_sum_sq = np.ones(2)
    gradient = np.zeros_like(weights)
    rng = np.random.default_rng(0)
    starts = range(0, len(labels), batch_tokens)
    for step in range(steps):
        batch = slice(start := starts[step % len(starts)], start + batch_tokens)
        batch_features = features[:, batch]
        batch_has_prev = has_prev[batch]
        y_true = labels[batch]
        batch_features = np.where(
            rng.random(batch_features.shape, np.float32) < dropout,
            _DROPPED_FEATURE,
            batch_features,
        )
        marginals, expected_pairs = forward_backward(
            model.log_odds(batch_features), batch_has_prev, model.coupling
        )
        errors = (y_true - marginals).astype(np.float32)

        feature_ids = batch_features.ravel()
        np.add.at(gradient, feature_ids, np.tile(errors, len(batch_features)))
        gradient[_DROPPED_FEATURE] = 0
        feature_grads = gradient[feature_ids]
        gradient[feature_ids] = 0
        sum_sq[feature_ids] += feature_grads**2
        weights[feature_ids] += (
            learning_rate * feature_grads / np.sqrt(sum_sq[feature_ids])
        )

        shared_grads = np.array(
            [
                errors.sum(),
                (y_true[1:] & y_true[:-1] & batch_has_prev[1:]).sum() - expected_pairs,
            ]
        )
        shared_sum_sq += shared_grads**2
        model.bias, model.coupling = (
            model.bias,
            model.coupling,
        ) + learning_rate * shared_grads / np.sqrt(shared_sum_sq)
    return model
