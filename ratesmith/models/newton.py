"""Distributed damped Newton solver for GLMs with a log link and a power variance function.

Power 1 is Poisson, 2 is gamma, and values in between are Tweedie. MLlib's solver initialises from the observed values
and diverges when the target is mostly zero, so this solver initialises from the mean. Related fits, such as one per
cap, fold, power or penalty, share the same passes over the data.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np

from ratesmith.models.blocks import Block, Blocks
from ratesmith.models.design import Design, DesignRows, Shape, generalised_inverse
from ratesmith.models.linear import LinearModel

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# Newton's method converges quadratically, so a step this small gives about ten digits of accuracy.
_STEP_TOLERANCE = 1e-5
_CONVERGENCE_TOLERANCE = 1e-13
_MIN_MEAN = 1e-12
_MAX_SUMS_PER_PASS = 8 << 20


class RegressionSpec(NamedTuple):
    """Settings for one regression on a shared table: target column, variance power, held-out fold and ridge penalty."""

    target: str
    power: float
    held_out: int | None = None
    penalty: float = 0.0

    def weights(self, block: Block) -> np.ndarray:
        weights = (
            block["weight"] if "weight" in block else np.ones(len(block[self.target]))
        )
        return (
            weights
            if self.held_out is None
            else weights * (block["fold"] != self.held_out)
        )


def loss_terms(
    y, weights, margin, power: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the per-row expected and observed terms and the total loss. The gradient is ``expected - observed``."""
    expected = weights * np.exp((2 - power) * margin)
    observed = weights * y * np.exp(np.minimum((1 - power) * margin, 700))
    expected_component = (
        np.sum(expected * margin) if power == 2 else np.sum(expected) / (2 - power)
    )
    observed_component = (
        -np.sum(observed * margin) if power == 1 else np.sum(observed) / (power - 1)
    )
    return expected, observed, expected_component + observed_component


def _initial_sums(
    shape: Shape, problems: Sequence[RegressionSpec], block: Block
) -> np.ndarray:
    """Compute each problem's invalid target count, weighted target sum and weighted design column sums."""
    rows = DesignRows(shape, block, len(block[problems[0].target]))
    sums = []
    for problem in problems:
        y = block[problem.target]
        weights = problem.weights(block)
        sums += [
            [(~np.isfinite(y) | (y < 0)).sum(), weights @ y],
            rows.column_sums(weights),
        ]
    return np.concatenate(sums)


def _derivatives(
    shape: Shape, trials: Sequence[tuple[RegressionSpec, np.ndarray]], block: Block
) -> np.ndarray:
    """Compute each problem's total loss, gradient and Hessian at its trial coefficients."""
    rows = DesignRows(shape, block, len(block[trials[0][0].target]))
    loss_and_grads = []
    hessian_weights = []
    with np.errstate(all="ignore"):
        for problem, coefficients in trials:
            y, power = block[problem.target], problem.power
            expected, observed, loss = loss_terms(
                y, problem.weights(block), rows.times(coefficients), power
            )
            loss_and_grads.append(
                np.append(loss, rows.column_sums(expected - observed))
            )
            hessian_weights.append((2 - power) * expected + (power - 1) * observed)
        return np.hstack(
            [
                loss_and_grads,
                rows.grams(np.array(hessian_weights)).reshape(len(trials), -1),
            ]
        ).ravel()


class SolverState:
    """Solver state for one regression on a centred design. ``support`` holds each term's weighted column sum."""

    def __init__(
        self,
        design: Design,
        problem: RegressionSpec,
        target_total: float,
        support: np.ndarray,
    ):
        self.design = design
        self.problem = problem
        self.support = support
        self._numeric_terms = slice(len(support) - len(design.numeric), None)
        self._ridge = problem.penalty * (np.arange(len(support)) > 0)
        self.mean = target_total / support[0] if target_total > 0 else _MIN_MEAN
        self._accepted = np.zeros(len(support))
        self._step = np.zeros(len(support))
        self._accepted[0], self._loss, self._full_rank = (
            math.log(self.mean),
            math.inf,
            0,
        )
        self.iterations = 0
        self.converged = False
        self.is_done = not target_total > 0

    @property
    def coefficients(self) -> np.ndarray:
        return self._accepted + self._step

    @property
    def seen_levels(self) -> list[np.ndarray]:
        """A boolean mask per categorical factor, marking the levels present in the training data."""
        non_baseline_weights = (
            self.support[list(terms.values())[1:]] for terms in self.design.level_terms
        )
        return [
            np.append(self.support[0] - w.sum() > 1e-13 * self.support[0], w > 0)
            for w in non_baseline_weights
        ]

    @property
    def model(self) -> LinearModel:
        """The model at the current coefficients, restricted to levels seen in training."""
        model = LinearModel.from_coefficients(
            self.design, self.design.uncentred(self.coefficients), log_link=True
        )
        effects = {
            name: {
                level: effect
                for (level, effect), is_seen in zip(factor_effects.items(), seen_mask)
                if is_seen
            }
            for (name, factor_effects), seen_mask in zip(
                model.effects.items(), self.seen_levels
            )
        }
        return replace(model, effects=effects)

    def advance(self, sums: np.ndarray) -> None:
        """Run one Newton iteration using the loss, gradient and Hessian at ``coefficients``.

        If the loss increased or any value is non-finite, backtrack by halving the previous step.
        """
        n_terms = len(self.support)
        ridge_gradient = self._ridge * self.coefficients
        loss = sums[0] + ridge_gradient @ self.coefficients / 2
        gradient = sums[1 : n_terms + 1] + ridge_gradient
        hessian = sums[n_terms + 1 :].reshape(n_terms, n_terms) + np.diag(self._ridge)
        self.iterations += 1
        if not (
            np.isfinite(sums).all() and loss <= self._loss + 1e-12 * abs(self._loss)
        ):
            self._step = self._step / 2
            return
        self._accepted, self._loss = self.coefficients, loss
        inverse, rank = generalised_inverse(hessian)
        self._step, self._full_rank = -inverse @ gradient, max(self._full_rank, rank)

        step_sizes = np.abs(self._step)
        step_sizes[self._numeric_terms] *= np.sqrt(
            np.diag(hessian)[self._numeric_terms] / hessian[0, 0]
        )
        within_tolerance = bool(step_sizes.max() < _STEP_TOLERANCE)
        # A level with an all-zero target has no finite optimum: its coefficient keeps decreasing until the loss
        # stops improving or the Hessian loses rank.
        is_diverging = (
            step_sizes.max() > 0.5
            and -gradient @ self._step < _CONVERGENCE_TOLERANCE * abs(loss)
        )
        self.converged, self.is_done = (
            within_tolerance and rank == self._full_rank,
            within_tolerance or is_diverging,
        )


def solve(
    blocks: Blocks,
    design: Design,
    problems: Sequence[RegressionSpec],
    max_iterations: int = MAX_ITERATIONS,
) -> list[SolverState]:
    """Fit all ``problems`` and return their final solver states.

    Runs one initialisation pass, then one pass per Newton step, batching as many problems as fit in memory.
    """
    if not all(1 <= problem.power <= 2 for problem in problems):
        raise ValueError("the variance power must lie between 1 and 2")
    n_terms = len(design.terms)
    initial_sums = blocks.total(
        partial(_initial_sums, design.shape, problems), len(problems) * (2 + n_terms)
    )
    initial_sums = initial_sums.reshape(len(problems), -1)
    if initial_sums[:, 0].any():
        raise ValueError("a Tweedie target cannot be negative, infinite or NaN")
    states = [
        SolverState(design, problem, totals[1], totals[2:])
        for problem, totals in zip(problems, initial_sums)
    ]
    batch_size = max(_MAX_SUMS_PER_PASS // n_terms**2, 1)
    while batch := [
        state
        for state in states
        if not state.is_done and state.iterations < max_iterations
    ][:batch_size]:
        trials = [(state.problem, state.coefficients) for state in batch]
        sums = blocks.total(
            partial(_derivatives, design.shape, trials),
            len(trials) * (1 + n_terms + n_terms * n_terms),
        )
        for state, state_sums in zip(batch, sums.reshape(len(batch), -1)):
            state.advance(state_sums)
    if n_failed := sum(not state.converged for state in states):
        logger.warning(
            "%d of %d regressions found no finite optimum (has a level no losses?)",
            n_failed,
            len(states),
        )
    logger.info(
        "the regressions took up to %d iterations",
        max(state.iterations for state in states),
    )
    return states


def _fold_sums(
    shape: Shape, target: str, fits: Sequence[tuple], block: Block
) -> np.ndarray:
    """Compute the cross-validation sums for each fit.

    Returns the predicted and actual claim costs of the training rows, followed by the count, exposure, and expected
    and observed loss terms of the scorable held-out rows.
    """
    y = block[target]
    exposure = block["exposure"]
    sums = []
    rows = DesignRows(shape, block, len(y))
    for problem, coefficients, seen_levels in fits:
        margin = rows.times(coefficients)
        is_scored = block["fold"] == problem.held_out
        train_idx = np.flatnonzero(~is_scored)
        for i, seen_mask in enumerate(seen_levels):
            is_scored &= seen_mask[block[f"code_{i}"]]
        expected, observed, _ = loss_terms(
            y[is_scored], exposure[is_scored], margin[is_scored], problem.power
        )
        sums += [
            exposure[train_idx] @ np.exp(margin[train_idx]),
            exposure[train_idx] @ y[train_idx],
        ]
        sums += [
            is_scored.sum(),
            exposure[is_scored].sum(),
            expected.sum(),
            observed.sum(),
        ]
    return np.array(sums, float)


def cross_validation_losses(
    blocks: Blocks,
    candidates: Sequence[Sequence[SolverState]],
    target: str,
    rebalance: bool = False,
) -> list[tuple[int, float]]:
    """Return the number of scorable held-out rows and their mean Tweedie loss for each candidate.

    Each candidate has one fit per fold. The loss is computed against ``target`` and weighted by ``exposure``. With
    ``rebalance``, each fit's predictions are first scaled to match the weighted target total of its training folds.
    """
    fits = [
        (state.problem, state.coefficients, state.seen_levels)
        for states in candidates
        for state in states
    ]
    sums = blocks.total(
        partial(_fold_sums, candidates[0][0].design.shape, target, fits), 6 * len(fits)
    )
    predicted, actual, count, exposure, expected, observed = sums.reshape(
        len(candidates), -1, 6
    ).transpose(2, 0, 1)
    power = np.array([[states[0].problem.power] for states in candidates])
    with np.errstate(all="ignore"):
        scale = actual / predicted if rebalance else 1.0
        losses = expected * scale ** (2 - power) / (2 - power) + observed * scale ** (
            1 - power
        ) / (power - 1)
        mean_losses = np.where(exposure > 0, losses, 0).sum(axis=1) / exposure.sum(
            axis=1
        )
    return list(zip(count.sum(axis=1).astype(int).tolist(), mean_losses.tolist()))
