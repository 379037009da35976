"""Model selection for a Tweedie regression: the large-loss cap of its target, and its variance power."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from ratesmith.functions.caps import cap_label, get_available_caps, pure_premium_column
from ratesmith.functions.tweedie import check_power, density_series
from ratesmith.models.blocks import Block, Blocks
from ratesmith.models.design import Design, DesignRows, Shape, filter_complete_rows
from ratesmith.models.newton import (
    MAX_ITERATIONS,
    RegressionSpec,
    loss_terms,
    cross_validation_losses,
    solve,
)
from ratesmith.models.tweedie_glm import GLM_POWER
from ratesmith.operators.features import number_or_zero
from ratesmith.schema import EXPOSURE, POLICY_KEY, RATING_FACTORS, TARGET, Factors
from ratesmith.sources.tables import create_small_table

PROFILED_PERCENTS = range(120, 191, 5)

# Losses within this ratio of the minimum are treated as tied, so that the lowest cap is selected.
_TIED_LOSS = 1.000001


def compare_caps(
    mart_df: DataFrame,
    factors: Factors = RATING_FACTORS,
    power: float = GLM_POWER,
    folds: int = 5,
    key: str = POLICY_KEY,
) -> DataFrame:
    """Cross-validate every cap in the mart by how well a regression on it predicts the uncapped losses out of fold.

    A cap lowers the variance of the relativities and biases them. It also lowers the price level, which is irrelevant
    to that trade-off, so each fit is first rescaled to the uncapped total. Folds are assigned by ``key`` modulo ``folds``.
    ``is_best`` marks the lowest cap whose loss ties with the minimum, and ``unconverged_folds`` lists the folds whose
    fits did not converge.
    """
    check_power(power)
    caps = [*get_available_caps(mart_df.columns), None]
    targets = list(map(pure_premium_column, caps))
    complete_df = filter_complete_rows(mart_df, factors, *targets)
    design = Design.for_fit(complete_df, factors)
    extra_columns = number_or_zero(complete_df, EXPOSURE).alias("exposure"), pmod(
        key, lit(folds)
    ).alias("fold")
    with Blocks(
        complete_df.select(*design.encoded(complete_df), *targets, *extra_columns),
        spread=True,
    ) as blocks:
        solutions = solve(
            blocks,
            design,
            [
                RegressionSpec(target, power, fold)
                for target in targets
                for fold in range(folds)
            ],
        )
        fits_by_cap = [
            solutions[start : start + folds]
            for start in range(0, len(solutions), folds)
        ]
        results = cross_validation_losses(
            blocks, fits_by_cap, pure_premium_column(None), rebalance=True
        )

    min_loss = min(
        (loss for _, loss in results if math.isfinite(loss)), default=math.nan
    )
    best_index = next(
        (
            index
            for index, (_, loss) in enumerate(results)
            if loss <= min_loss * _TIED_LOSS
        ),
        0,
    )
    result_rows = (
        (
            cap_label(cap),
            *result,
            index == best_index,
            [fit.problem.held_out for fit in fits if not fit.converged],
        )
        for index, (cap, result, fits) in enumerate(zip(caps, results, fits_by_cap))
    )
    schema = "cap_label string, scored_policies bigint, cv_loss double, is_best boolean, unconverged_folds array<int>"
    return create_small_table(mart_df.sparkSession, result_rows, schema)


def _compute_total_losses(
    shape: Shape, fits: Sequence[tuple[float, np.ndarray]], block: Block
) -> np.ndarray:
    """Return the number of rows with a positive target, followed by each fit's total loss."""
    y = block[TARGET]
    design_rows = DesignRows(shape, block, len(y))
    return np.array(
        [
            (y > 0).sum(),
            *(
                loss_terms(y, 1.0, design_rows.times(coefs), power)[2]
                for power, coefs in fits
            ),
        ]
    )


def _compute_series_sums(
    trials: Sequence[tuple[float, float]], block: Block
) -> np.ndarray:
    positive_targets = block[TARGET][block[TARGET] > 0]
    return np.array(
        [
            component.sum()
            for trial in trials
            for component in density_series(positive_targets, *trial)
        ]
    )


def _estimate_dispersions(
    blocks: Blocks, powers: np.ndarray, losses: np.ndarray, num_claimants: float
) -> list[np.ndarray]:
    """Return the maximum likelihood dispersion and its log-likelihood for each power.

    At the maximum, the claim counts implied by the losses sum to ``loss * (power - 1) / dispersion``. Newton's method
    solves this on the log scale. It starts from one claim per loss, which gives the largest possible dispersion.
    """
    log_dispersions = np.log(losses * (powers - 1) / num_claimants)
    for _ in range(MAX_ITERATIONS):
        dispersions = np.exp(log_dispersions)
        sums = blocks.total(
            partial(_compute_series_sums, list(zip(powers, dispersions))),
            3 * len(powers),
        )
        normalisers, claim_counts, variance = sums.reshape(-1, 3).T
        residuals = np.log(losses * (powers - 1) / (dispersions * claim_counts))
        steps = np.clip(
            residuals / np.maximum(1 - variance / (claim_counts * (powers - 1)), 1e-3),
            -1,
            1,
        )
        if np.abs(steps).max() < 1e-9:
            break
        log_dispersions += steps
    return [dispersions, normalisers - losses / dispersions]


def power_profile(
    df: DataFrame,
    factors: Factors = RATING_FACTORS,
    target: str = TARGET,
    power_percents: Sequence[int] = PROFILED_PERCENTS,
) -> DataFrame:
    """Compute the profile likelihood of the variance power, optimising the coefficients and dispersion at each power.

    ``is_best`` marks the first power with the highest likelihood. If no target is positive, the likelihood has no maximum.
    """
    powers = np.array(power_percents) / 100
    for power in powers:
        check_power(power)
    complete_df = filter_complete_rows(df, factors, target)
    design = Design.for_fit(complete_df, factors)
    with Blocks(
        complete_df.select(
            *design.encoded(complete_df), col(target).cast("double").alias(TARGET)
        ),
        spread=True,
    ) as blocks:
        solutions = solve(
            blocks, design, [RegressionSpec(TARGET, power) for power in powers]
        )
        fits = [
            (solution.problem.power, solution.coefficients) for solution in solutions
        ]
        (num_claimants,), losses = np.split(
            blocks.total(
                partial(_compute_total_losses, design.shape, fits), 1 + len(fits)
            ),
            [1],
        )
        estimates = (
            _estimate_dispersions(blocks, powers, losses, num_claimants)
            if num_claimants
            else [powers * math.nan] * 2
        )

    n = round(solutions[0].support[0])
    best_percent = power_percents[np.argmax(estimates[1])]
    result_rows = (
        (percent, n, *stats, percent == best_percent)
        for percent, *stats in zip(power_percents, *estimates)
    )
    schema = "power_percent int, n bigint, dispersion double, log_likelihood double, is_best boolean"
    return create_small_table(df.sparkSession, result_rows, schema)
