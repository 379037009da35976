"""Ridge-regularised Tweedie GLM with linear splines, rare-level grouping and interactions.

Each numeric factor is expanded into ramp basis functions that rise from 0 to 1 between adjacent knots. A ramp's
coefficient is the change in log price over its interval, so one penalty both smooths splines and shrinks level effects.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from ratesmith.functions.columns import unpivot_factors, level_code, as_factor_level
from ratesmith.models.blocks import Block, Blocks
from ratesmith.models.design import Design, filter_complete_rows
from ratesmith.models.linear import LinearModel
from ratesmith.models.newton import RegressionSpec, cross_validation_losses, solve
from ratesmith.models.tweedie_glm import GLM_POWER
from ratesmith.operators.draws import assign_folds
from ratesmith.operators.features import number_or_zero, numeric_value
from ratesmith.operators.quantiles import learn_bins
from ratesmith.schema import EXPOSURE, POLICY_KEY, RATING_FACTORS, TARGET, Factors
from ratesmith.sources.storage import ScratchFolder, join_path, read_json, write_json
from ratesmith.sources.tables import create_small_table

RARE_LEVELS = "(thin levels)"
PENALTIES = (10.0, 100.0, 1_000.0, 3_000.0, 10_000.0, 100_000.0)

_FILE_NAME = "refined_model.json"


@dataclass(frozen=True)
class FeatureExpansion:
    """Spline knots per numeric factor, rare levels to group per categorical factor, and interaction pairs."""

    knots: Mapping[str, Sequence[float]]
    thin_levels: Mapping[str, Sequence[str]]
    interactions: Sequence[Sequence[str]]

    @classmethod
    def learn(
        cls, rows: DataFrame, factors: Factors, n_segments: int, min_frequency: float
    ) -> Self:
        """Learn quantile knots, rare levels and all pairwise interactions of non-constant numeric factors.

        A level is rare if its fraction of the rows is below ``min_frequency``.
        """
        knots = {
            name: sorted(set(bins.edges))
            for name, bins in learn_bins(rows, factors.numeric, n_segments).items()
        }
        rare_levels = {name: [] for name in factors.text}
        if factors.text:
            counts_df = (
                rows.select(unpivot_factors(factors.text))
                .groupBy("factor", "level")
                .count()
            )
            for factor, level, _ in sorted(
                counts_df.filter(col("count") < min_frequency * rows.count()).collect()
            ):
                rare_levels[factor].append(level)
        non_constant_factors = [
            name for name, factor_knots in knots.items() if len(factor_knots) > 1
        ]
        return cls(
            knots, rare_levels, list(map(list, combinations(non_constant_factors, 2)))
        )

    def with_terms(self, df: DataFrame) -> tuple[DataFrame, Factors]:
        """Return ``df`` with the derived features added, and their names. Splines are flat beyond the outer knots."""
        groups, ramps, scaled = {}, {}, {}
        for name, rare_levels in self.thin_levels.items():
            rare_group = when(isnotnull(level_code(name, rare_levels)), RARE_LEVELS)
            groups[f"{name}_group"] = rare_group.when(
                isnotnull(name), as_factor_level(name)
            )
        for name, knots in self.knots.items():
            value, basis = numeric_value(df, name), {}
            for i, (low, high) in enumerate(pairwise(knots), start=1):
                ramp = (
                    when(value <= low, 0.0)
                    .when(value >= high, 1.0)
                    .otherwise((value - low) / (high - low))
                )
                basis[f"{name}_ramp_{i}"] = ramp
            ramps |= basis
            scaled[name] = 2 * sum(map(col, basis)) / max(len(basis), 1) - 1
        interactions = {
            f"{left}_by_{right}": scaled[left] * scaled[right]
            for left, right in self.interactions
        }
        return df.withColumns(groups | ramps).withColumns(interactions), Factors(
            groups, ramps | interactions
        )


def numeric_terms(
    knots: Mapping[str, Sequence[float]],
    interactions: Sequence[Sequence[str]],
    block: Block,
) -> list[np.ndarray]:
    """Compute the numeric features of ``FeatureExpansion.with_terms`` in NumPy.

    ``block`` must hold the factors in ``knots``, in order, as columns named ``factor_<n>``.
    """
    terms, scaled = [], {}
    for i, name in enumerate(knots):
        basis = [
            ((block[f"factor_{i}"] - low) / (high - low)).clip(0, 1)
            for low, high in pairwise(knots[name])
        ]
        terms += basis
        scaled[name] = 2 * sum(basis) / max(len(basis), 1) - 1
    return terms + [scaled[left] * scaled[right] for left, right in interactions]


def _term_sums(
    terms_of: Callable[[Block], list[np.ndarray]], block: Block
) -> np.ndarray:
    return np.array([len(block[TARGET]), *map(np.sum, terms_of(block))], float)


def _with_centred_terms(
    terms_of: Callable[[Block], list[np.ndarray]],
    centres: Sequence[float],
    block: Block,
) -> Block:
    terms = enumerate(zip(terms_of(block), centres))
    return {
        **block,
        **{f"number_{i}": values - centre for i, (values, centre) in terms},
    }


@dataclass(frozen=True)
class RefinedModel:
    """A linear model fitted with a ridge ``penalty`` on the features produced by ``refinement``."""

    refinement: FeatureExpansion
    penalty: float
    regression: LinearModel

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the prediction column, which is null for a null factor or unseen level. Supports streaming DataFrames."""
        expanded_df, terms = self.refinement.with_terms(df)
        return self.regression.transform(expanded_df, name).drop(*terms.names)

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, join_path(folder, _FILE_NAME), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        saved = read_json(spark, join_path(folder, _FILE_NAME))
        if saved is None:
            raise FileNotFoundError(f"there is no saved refined regression in {folder}")
        return cls(
            FeatureExpansion(**saved["refinement"]),
            saved["penalty"],
            LinearModel(**saved["regression"]),
        )


class RefinedFit(NamedTuple):
    """The fitted model and the cross-validation loss of each candidate penalty."""

    model: RefinedModel
    penalty_table: DataFrame


def fit_refined_glm(
    df: DataFrame,
    factors: Factors = RATING_FACTORS,
    target: str = TARGET,
    power: float = GLM_POWER,
    penalties: Sequence[float] = PENALTIES,
    n_segments: int = 6,
    min_frequency: float = 0.01,
    n_folds: int = 3,
    seed: int = 42,
) -> RefinedFit:
    """Select the penalty with the lowest exposure-weighted cross-validation loss and refit on all complete rows.

    Spline and interaction terms far outnumber the input factors, so they are recomputed on each pass and never stored.
    """
    columns = dict.fromkeys([POLICY_KEY, EXPOSURE, target, *factors.names])
    with ScratchFolder(df.sparkSession) as scratch:
        complete_df = scratch.store(
            filter_complete_rows(df, factors, target).select(*columns)
        )
        expansion = FeatureExpansion.learn(
            complete_df, factors, n_segments, min_frequency
        )
        expanded_df, terms = expansion.with_terms(complete_df)
        label_cols = col(target).cast("double").alias(TARGET), number_or_zero(
            complete_df, EXPOSURE
        ).alias("exposure")
        design = Design.for_fit(expanded_df, terms, centred=False)
        code_cols = design.encoded(expanded_df)[: len(terms.text)]
        numeric_cols = (
            numeric_value(complete_df, name).alias(f"factor_{i}")
            for i, name in enumerate(expansion.knots)
        )
        train_df = expanded_df.select(
            POLICY_KEY, *code_cols, *numeric_cols, *label_cols
        )
        compute_terms = partial(numeric_terms, expansion.knots, expansion.interactions)
        with Blocks(
            assign_folds(train_df, n_folds, seed).drop(POLICY_KEY), spread=True
        ) as blocks:
            sums = blocks.total(
                partial(_term_sums, compute_terms), 1 + len(terms.numeric)
            )
            design = replace(design, centres=(sums[1:] / sums[0]).tolist())
            blocks.widen(partial(_with_centred_terms, compute_terms, design.centres))
            fits = solve(
                blocks,
                design,
                [
                    RegressionSpec(TARGET, power, fold, p)
                    for p in penalties
                    for fold in range(n_folds)
                ],
            )
            fits_by_penalty = [
                fits[start : start + n_folds] for start in range(0, len(fits), n_folds)
            ]
            losses = {
                p: loss
                for p, (_, loss) in zip(
                    penalties, cross_validation_losses(blocks, fits_by_penalty, TARGET)
                )
            }
            best_penalty = min(
                (p for p in penalties if math.isfinite(losses[p])),
                key=losses.get,
                default=max(penalties),
            )
            (final_fit,) = solve(
                blocks, design, [RegressionSpec(TARGET, power, penalty=best_penalty)]
            )
    cv_results = (
        (penalty, loss, penalty == best_penalty) for penalty, loss in losses.items()
    )
    penalty_df = create_small_table(
        df.sparkSession, cv_results, "penalty double, cv_loss double, is_best boolean"
    )
    return RefinedFit(
        RefinedModel(expansion, best_penalty, final_fit.model), penalty_df
    )
