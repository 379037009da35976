"""Ordinary least squares computed from a single cross-product aggregation, with classical inference."""

from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, get

from ratesmith.functions.columns import constant_array
from ratesmith.functions.distributions import (
    f_p_value,
    student_critical_value,
    student_p_value,
)
from ratesmith.models.design import Design, filter_complete_rows, generalised_inverse
from ratesmith.models.linear import LinearModel
from ratesmith.schema import RATING_FACTORS, TARGET, Factors
from ratesmith.sources.tables import create_small_table

# A sum of squares below this fraction of the target's raw sum of squares is treated as rounding error.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LeastSquaresFit:
    """Result of an OLS fit.

    ``n`` is the number of training rows and ``rank`` is the number of linearly independent terms. ``gram`` and
    ``inverse_gram`` are computed from the centred design matrix.
    """

    design: Design
    target: str
    coefficients: np.ndarray
    gram: np.ndarray
    inverse_gram: np.ndarray
    n: int
    rank: int
    total_squares: np.float64
    residual_squares: np.float64

    @property
    def model(self) -> LinearModel:
        return LinearModel.from_coefficients(
            self.design, self.coefficients, log_link=False
        )

    @property
    def df_resid(self) -> int:
        return self.n - self.rank

    @property
    def residual_variance(self) -> float:
        return float(self.residual_squares) / self.df_resid if self.df_resid else np.nan

    @np.errstate(all="ignore")
    def coefficient_table(
        self, spark: SparkSession, confidence: float = 0.95
    ) -> DataFrame:
        """Return each term's coefficient, standard error, t-test and confidence interval."""
        std_errors = np.sqrt(
            self.residual_variance
            * np.diag(self.design.uncentred_covariance(self.inverse_gram))
        )
        t_critical = student_critical_value(confidence, self.df_resid)
        rows = [
            (
                term,
                coef,
                se,
                t,
                student_p_value(t, self.df_resid),
                coef - t_critical * se,
                coef + t_critical * se,
            )
            for term, coef, se, t in zip(
                self.design.terms,
                self.coefficients,
                std_errors,
                self.coefficients / std_errors,
            )
        ]
        fields = "coefficient double, std_error double, t_value double, p_value double, ci_low double, ci_high double"
        return create_small_table(spark, rows, f"term string, {fields}")

    @np.errstate(all="ignore")
    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row of overall fit statistics. Undefined statistics are null."""
        n = np.float64(self.n)
        df_model = self.rank - 1
        rss = self.residual_squares
        r_squared = 1 - rss / self.total_squares
        f_value = (
            (self.total_squares - rss) / df_model / self.residual_variance
            if df_model
            else np.nan
        )
        log_likelihood = -n / 2 * (np.log(2 * np.pi * rss / n) + 1)
        # Derive the smallest eigenvalue of the Gram matrix from its inverse for numerical accuracy.
        gram = self.design.uncentred_gram(self.gram)
        inverse = self.design.uncentred_covariance(self.inverse_gram)
        eigenvalue_ratio = (
            np.linalg.eigvalsh(gram)[-1] * np.linalg.eigvalsh(inverse)[-1]
        )
        stats = {
            "r_squared": r_squared,
            "adj_r_squared": 1 - (n - 1) / self.df_resid * (1 - r_squared),
            "f_value": f_value,
            "f_p_value": (
                f_p_value(f_value, df_model, self.df_resid)
                if np.isfinite(f_value)
                else None
            ),
            "log_likelihood": log_likelihood,
            "aic": 2 * self.rank - 2 * log_likelihood,
            "bic": self.rank * np.log(n) - 2 * log_likelihood,
            "condition_number": (
                np.sqrt(eigenvalue_ratio) if self.rank == len(self.gram) else None
            ),
        }
        schema = "n bigint, df_model int, df_resid bigint, " + ", ".join(
            f"{name} double" for name in stats
        )
        return create_small_table(
            spark, [(self.n, df_model, self.df_resid, *stats.values())], schema
        )


def _aggregate_level_totals(df: DataFrame, design: Design, target: str) -> pa.Table:
    """Sum the cross-products of the intercept, numeric factors and target into ``sums``, overall and per level.

    For pairs of levels, only the row count is kept. ``terms`` holds the design matrix indices of each row's levels.
    """
    widths, numeric_count = design.shape
    code_cols = [f"code_{i}" for i in range(len(widths))]
    operands = ["1D", *(f"number_{i}" for i in range(numeric_count)), "target"]
    products = {
        f"sum_{i}": f"{a} * {b}"
        for i, (a, b) in enumerate(combinations_with_replacement(operands, 2))
    }
    grouped = df.select(
        *design.encoded(df), F.col(target).cast("double").alias("target")
    ).groupBy(*code_cols)
    grouped = grouped.agg(
        *(expr(f"sum({product}) AS {name}") for name, product in products.items())
    )
    marginals = grouped.groupingSets(
        [list(cols) for size in range(3) for cols in combinations(code_cols, size)],
        *code_cols,
    )

    indices = (
        get(constant_array(lookup.values(), "int"), col)
        for lookup, col in zip(design.level_terms, code_cols)
    )
    terms = array_compact(array(*indices).cast("array<int>"))
    totals_df = marginals.agg(array(*map(F.sum, products)).alias("sums")).select(
        terms.alias("terms"), "sums"
    )
    return totals_df.selectExpr(
        "terms", "if(size(terms) = 2, slice(sums, 1, 1), sums) AS sums"
    ).toArrow()


def _compute_gram_matrix(df: DataFrame, design: Design, target: str) -> np.ndarray:
    """Compute the Gram matrix of the design's terms, with the target appended as the last column.

    One-hot columns are never materialised: their cross-products come from per-level totals and level-pair counts.
    """
    totals = _aggregate_level_totals(df, design, target)
    n_terms = len(design.terms)

    def get_totals(n_levels: int) -> list[np.ndarray]:
        filtered = totals.filter(
            pc.equal(pc.list_value_length(totals["terms"]), n_levels)
        )
        return [pc.list_flatten(column).to_numpy() for column in filtered.columns]

    # Baseline levels map to the placeholder index ``n_terms``, which is dropped below. The target takes the next index.
    dense_indices = np.array([*design.dense_terms, n_terms + 1])
    gram = np.zeros((n_terms + 2, n_terms + 2))
    (_, overall_sums), (terms, level_sums), (pairs, pair_counts) = map(
        get_totals, range(3)
    )
    level_sums = level_sums.reshape(-1, len(overall_sums))
    for row_idx, col_idx, values in [
        (
            *(dense_indices[idx] for idx in np.triu_indices(len(dense_indices))),
            overall_sums,
        ),
        (terms, terms, level_sums[:, 0]),
        (terms[:, None], dense_indices, level_sums[:, : len(dense_indices)]),
        (pairs[::2], pairs[1::2], pair_counts),
    ]:
        gram[row_idx, col_idx] = gram[col_idx, row_idx] = values
    non_baseline_indices = [*range(n_terms), n_terms + 1]
    return gram[np.ix_(non_baseline_indices, non_baseline_indices)]


def fit_least_squares(
    df: DataFrame, factors: Factors = RATING_FACTORS, target: str = TARGET
) -> LeastSquaresFit:
    """Fit ``target`` by OLS on rows with no null factors. An effect is split across collinear terms."""
    complete_df = filter_complete_rows(df, factors, target)
    design = Design.for_fit(complete_df, factors)
    augmented_gram = _compute_gram_matrix(complete_df, design, target)
    gram = augmented_gram[:-1, :-1]
    xty = augmented_gram[-1, :-1]
    yty = augmented_gram[-1, -1]
    if not np.isfinite(yty):
        raise ValueError("the target cannot be infinite or NaN")
    inverse, rank = generalised_inverse(gram)
    n, coefficients = int(gram[0, 0]), inverse @ xty
    coefficients += inverse @ (xty - gram @ coefficients)
    tss = yty - xty[0] ** 2 / n
    rss = yty - coefficients @ (2 * xty - gram @ coefficients)
    total_squares, residual_squares = (
        abs(value) * (value > _NOISE_TOLERANCE * yty) for value in (tss, rss)
    )
    coefficients = design.uncentred(coefficients)
    return LeastSquaresFit(
        design,
        target,
        coefficients,
        gram,
        inverse,
        n,
        rank,
        total_squares,
        residual_squares,
    )
