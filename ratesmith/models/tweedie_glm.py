"""Log-link Tweedie GLM with significance tests and fit summaries. Poisson and gamma are the limiting cases."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratesmith.functions.caps import cap_label, get_available_caps, pure_premium_column
from ratesmith.functions.columns import as_double, sum_or_zero
from ratesmith.functions.distributions import normal_critical_value, normal_p_value
from ratesmith.functions.tweedie import tweedie_log_normaliser
from ratesmith.models.blocks import Block, Blocks
from ratesmith.models.design import (
    Design,
    DesignRows,
    Shape,
    filter_complete_rows,
    generalised_inverse,
)
from ratesmith.models.linear import LinearModel, predict_with_selected_model
from ratesmith.models.newton import MAX_ITERATIONS, RegressionSpec, loss_terms, solve
from ratesmith.operators.draws import assign_folds
from ratesmith.schema import POLICY_KEY, RATING_FACTORS, TARGET, Factors
from ratesmith.sources.storage import materialize
from ratesmith.sources.tables import create_small_table

GLM_POWER = 1.85


def _fit_statistics(
    shape: Shape, power: float, coefficients: np.ndarray, block: Block
) -> np.ndarray:
    """Compute the row count, fitted and saturated losses, Pearson chi-squared and expected Fisher information."""
    y = block[TARGET]
    weights = RegressionSpec(TARGET, power).weights(block)
    rows = DesignRows(shape, block, len(y))
    is_positive = y > 0
    margin = rows.times(coefficients)
    fisher_weights, _, loss = loss_terms(y, weights, margin, power)
    saturated_loss = loss_terms(
        y[is_positive], weights[is_positive], np.log(y[is_positive]), power
    )[2]
    if power == 2 and not is_positive.all():
        saturated_loss = -math.inf
    pearson_chi2 = fisher_weights @ (y * np.exp(np.minimum(-margin, 700)) - 1) ** 2
    return np.concatenate(
        [
            [len(y), loss, saturated_loss, pearson_chi2],
            rows.gram(fisher_weights).ravel(),
        ]
    )


@dataclass(frozen=True)
class TweedieFit:
    """Result of a Tweedie GLM fit. Losses are sums of ``tweedie_loss`` for the fitted, null and saturated models."""

    design: Design
    target: str
    weight: str | None
    power: float
    coefficients: np.ndarray
    iterations: int
    converged: bool
    inverse_information: np.ndarray
    n: int
    rank: int
    loss: float
    null_loss: float
    saturated_loss: float
    pearson_chi2: float

    @property
    def model(self) -> LinearModel:
        return LinearModel.from_coefficients(
            self.design, self.coefficients, log_link=True
        )

    @property
    def dispersion(self) -> float:
        return (
            self.pearson_chi2 / (self.n - self.rank) if self.n > self.rank else math.nan
        )

    @np.errstate(all="ignore")
    def coefficient_table(
        self, spark: SparkSession, confidence: float = 0.95
    ) -> DataFrame:
        """Return each term's coefficient, z-test and confidence interval, using the expected Fisher information.

        The ``coefficient`` column metadata records the number of ``iterations`` and whether the fit ``converged``.
        """
        std_errors = np.sqrt(self.dispersion * np.diag(self.inverse_information))
        z_critical = normal_critical_value(confidence)
        rows = [
            (
                term,
                coef,
                se,
                z,
                normal_p_value(z),
                coef - z_critical * se,
                coef + z_critical * se,
            )
            for term, coef, se, z in zip(
                self.design.terms,
                self.coefficients,
                std_errors,
                self.coefficients / std_errors,
            )
        ]
        fields = "coefficient double, std_error double, z_value double, p_value double, ci_low double, ci_high double"
        metadata = {"iterations": self.iterations, "converged": self.converged}
        return create_small_table(spark, rows, f"term string, {fields}").withMetadata(
            "coefficient", metadata
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row with the degrees of freedom, deviances, dispersion and convergence status."""
        deviances = (
            2 * (loss - self.saturated_loss)
            for loss in (min(self.loss, self.null_loss), self.null_loss)
        )
        counts = (self.n, self.rank - 1, self.n - self.rank)
        return create_small_table(
            spark,
            [
                (
                    *counts,
                    *deviances,
                    self.pearson_chi2,
                    self.dispersion,
                    self.iterations,
                    self.converged,
                )
            ],
            "n bigint, df_model int, df_resid bigint, deviance double, null_deviance double, pearson_chi2 double, "
            "dispersion double, iterations int, converged boolean",
        )

    def likelihood(self, df: DataFrame) -> DataFrame:
        """Return one row with the fitted and null models' full log-likelihoods and the Cox-Snell pseudo R-squared.

        ``df`` must be the training data.
        """
        if self.weight:
            raise ValueError("the log-likelihood is defined for unweighted fits only")
        stats = [None] * 3
        if self.dispersion > 0:
            y = as_double(self.target)
            positive_df = filter_complete_rows(
                df, self.design.factors, self.target
            ).filter(y > 0)
            normalisers_df = positive_df.select(
                tweedie_log_normaliser(y, self.power, self.dispersion).alias("value")
            )
            log_normaliser = normalisers_df.agg(sum_or_zero("value")).collect()[0][0]
            stats = [
                log_normaliser - loss / self.dispersion
                for loss in (self.loss, self.null_loss)
            ]
            stats.append(
                -math.expm1(
                    2 * (self.loss - self.null_loss) / (self.dispersion * self.n)
                )
            )
        return create_small_table(
            df.sparkSession,
            [(self.n, self.dispersion, *stats)],
            "n bigint, dispersion double, log_likelihood double, null_log_likelihood double, pseudo_r_squared double",
        )


def fit_tweedie_glm(
    df: DataFrame,
    factors: Factors = RATING_FACTORS,
    target: str = TARGET,
    power: float = GLM_POWER,
    weight: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> TweedieFit:
    """Fit ``target`` on rows with no null factors. If ``weight`` is set, only rows with a positive weight are used."""
    train_df = filter_complete_rows(df, factors, target)
    value_cols = [col(target).cast("double").alias(TARGET)]
    if weight:
        train_df = train_df.filter(as_double(weight) > 0)
        value_cols = [*value_cols, as_double(weight).alias("weight")]
    design = Design.for_fit(train_df, factors)
    n_terms = len(design.terms)
    with Blocks(train_df.select(*design.encoded(train_df), *value_cols)) as blocks:
        (state,) = solve(
            blocks, design, [RegressionSpec(TARGET, power)], max_iterations
        )
        sums = blocks.total(
            partial(_fit_statistics, design.shape, power, state.coefficients),
            4 + n_terms * n_terms,
        )
    n, loss, saturated_loss, pearson_chi2 = sums[:4].tolist()
    inverse_information, rank = generalised_inverse(sums[4:].reshape(n_terms, n_terms))
    return TweedieFit(
        design=design,
        target=target,
        weight=weight,
        power=power,
        coefficients=design.uncentred(state.coefficients),
        iterations=state.iterations,
        converged=state.converged,
        inverse_information=design.uncentred_covariance(inverse_information),
        n=int(n),
        rank=rank,
        loss=loss,
        null_loss=loss_terms(state.mean, state.support[0], math.log(state.mean), power)[
            2
        ],
        saturated_loss=saturated_loss,
        pearson_chi2=pearson_chi2,
    )


def fit_tweedie_glms(
    df: DataFrame,
    targets: Sequence[str],
    factors: Factors = RATING_FACTORS,
    power: float = GLM_POWER,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[str, LinearModel]:
    """Fit one unweighted model per target column, sharing the same passes over the data."""
    complete_df = filter_complete_rows(df, factors, *targets)
    design = Design.for_fit(complete_df, factors)
    problems = [RegressionSpec(f"target_{i}", power) for i in range(len(targets))]
    target_cols = (
        col(target).cast("double").alias(problem.target)
        for target, problem in zip(targets, problems)
    )
    with Blocks(
        complete_df.select(*design.encoded(complete_df), *target_cols), spread=True
    ) as blocks:
        states = solve(blocks, design, problems, max_iterations)
    return {target: state.model for target, state in zip(targets, states)}


def relativities_by_cap(
    mart_df: DataFrame, factors: Factors = RATING_FACTORS, power: float = GLM_POWER
) -> DataFrame:
    """Return each term's relativity for every loss cap in the mart, to show which terms are driven by large losses."""
    labels = {
        pure_premium_column(cap): cap_label(cap)
        for cap in (*get_available_caps(mart_df.columns), None)
    }
    models = fit_tweedie_glms(mart_df, list(labels), factors, power)
    rows = (
        (labels[target], *term)
        for target, model in models.items()
        for term in model.relativities(baselines=False)
    )
    return create_small_table(
        mart_df.sparkSession, rows, "cap_label string, term string, relativity double"
    )


def out_of_fold_predictions(
    df: DataFrame,
    factors: Factors = RATING_FACTORS,
    target: str = TARGET,
    power: float = GLM_POWER,
    n_folds: int = 5,
    seed: int = 42,
    key: str = POLICY_KEY,
) -> DataFrame:
    """Return the ``fold`` and out-of-fold ``prediction`` for each complete row.

    The prediction is null if the row has a level that is absent from the training folds.
    """
    complete_df = materialize(
        filter_complete_rows(df, factors, target).select(key, target, *factors.names)
    )
    cv_df = assign_folds(complete_df, n_folds, seed, key)
    design = Design.for_fit(complete_df, factors)
    with Blocks(
        cv_df.select(
            *design.encoded(cv_df), col(target).cast("double").alias(TARGET), "fold"
        )
    ) as blocks:
        states = solve(
            blocks,
            design,
            [RegressionSpec(TARGET, power, fold) for fold in range(n_folds)],
        )
    models = [state.model for state in states]
    return cv_df.select(
        key,
        target,
        "fold",
        predict_with_selected_model(models, col("fold"), cv_df).alias("prediction"),
    )
