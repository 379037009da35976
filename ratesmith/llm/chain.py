"""Forward-backward algorithm for a linear chain with binary tags, vectorised over many sequences.

A tag sequence's score is the sum of its positive tokens' ``emissions``, plus a transition score for each pair of
adjacent positive tokens.
"""

from typing import NamedTuple

import numpy as np

_MAX_LOG_ODDS = 30


class Marginals(NamedTuple):
    """Per-token marginals: P(token is positive), P(it and the previous token are), and its term of ``log Z``."""

    marked: np.ndarray
    continued: np.ndarray
    log_partition: np.ndarray


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` starting from ``x[-1] = 0``.

    Two steps compose into one of the same form, so recursively halving the sequence avoids a per-token loop.
    """
    if len(b) <= 1:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = b.copy()
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_values = values[1:-1:2]
    values[2::2] = (a[2::2] * prev_values + b[2::2]) / (c[2::2] * prev_values + 1)
    return values


def forward_backward(
    emissions: np.ndarray, transition_score: float, sequence_ids: np.ndarray
) -> Marginals:
    """Compute exact marginals. Adjacent tokens with equal ``sequence_ids`` belong to the same sequence."""
    odds = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_weight = np.exp(transition_score)
    has_prev = (np.diff(sequence_ids, prepend=-1) == 0).astype(float)
    has_next = np.roll(has_prev, -1)
    forward = _solve_recurrence(odds * transition_weight * has_prev, odds, has_prev)
    backward = _solve_recurrence(
        (odds * transition_weight * has_next)[::-1], odds[::-1], has_next[::-1]
    )[::-1]

    tag_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1) * has_prev
    joint = prev_forward * backward * transition_weight
    return Marginals(
        tag_odds / (1 + tag_odds),
        joint / (1 + prev_forward + backward + joint),
        np.log1p(forward),
    )
