"""The regression design: an intercept, indicators for all but each text factor's first level, and numeric factors."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count
from operator import and_
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, greatest, isnotnull, least, lit

from ratesmith.functions.columns import unpivot_factors, level_code
from ratesmith.models.blocks import Block
from ratesmith.operators.features import distinct_levels, numeric_value
from ratesmith.schema import RATING_FACTORS, Factors, require_columns
from ratesmith.session import run_concurrently
from ratesmith.sources.tables import create_small_table

# The number of levels of each text factor, and the number of numeric factors.
Shape = tuple[tuple[int, ...], int]

INTERCEPT = "intercept"

# Each iteration of a fit solves one dense system with a row per term. This is the memory limit for its matrix.
MATRIX_BYTES_SETTING = "spark.ratesmith.regression.maxMatrixBytes"
_MAX_MATRIX_BYTES = 384 << 20

_MAX_INLINE_LEVELS = 64

# Matrix products are computed in chunks of this many values, so that each chunk fits in the CPU cache.
_CACHED_NUMBERS = 1 << 16


def filter_complete_rows(
    df: DataFrame, factors: Factors, *extra_columns: str
) -> DataFrame:
    """Return the rows usable in a regression: those with every factor present and no null in ``extra_columns``.

    The null check on a non-nullable target is optimised away, so learning the levels never has to join the claims.
    """
    require_columns(df, *factors.names, *extra_columns)
    columns = [
        *factors.text,
        *extra_columns,
        *(numeric_value(df, name) for name in factors.numeric),
    ]
    return df.filter(reduce(and_, map(isnotnull, columns), lit(True)))


def _compute_centres(rows: DataFrame, names: Sequence[str]) -> list[float | None]:
    """Return each factor's mean, clamped to its range so that a constant factor centres to exactly 0 despite rounding."""
    columns = [numeric_value(rows, name) for name in names]
    means = (
        least(greatest(avg(column), F.min(column)), F.max(column)) for column in columns
    )
    return list(rows.agg(*means).first()) if names else []


@dataclass(frozen=True)
class Design:
    """Each text factor's levels in code point order, and the numeric factors with the ``centres`` to subtract."""

    levels: Mapping[str, Sequence[str]]
    numeric: Sequence[str]
    centres: Sequence[float]

    @classmethod
    def learn(cls, rows: DataFrame, factors: Factors = RATING_FACTORS) -> Self:
        """Build an uncentred design with all levels found in the output of ``filter_complete_rows``."""
        return cls(
            distinct_levels(rows, factors.text),
            factors.numeric,
            [0.0] * len(factors.numeric),
        )

    @classmethod
    def for_fit(
        cls, rows: DataFrame, factors: Factors = RATING_FACTORS, centred: bool = True
    ) -> Self:
        """Like ``learn``, but ``centred``, so that a factor far from 0 does not appear collinear with the intercept.

        The number of levels collected is limited by the memory budget.
        """
        spark = rows.sparkSession
        max_terms = math.isqrt(
            int(spark.conf.get(MATRIX_BYTES_SETTING, str(_MAX_MATRIX_BYTES))) // 8
        )

        def collect_levels() -> list:
            return (
                rows.select(unpivot_factors(factors.text))
                .distinct()
                .limit(max_terms + len(factors.text))
                .collect()
            )

        def collect_centres() -> list:
            return (
                _compute_centres(rows, factors.numeric)
                if centred
                else [0.0] * len(factors.numeric)
            )

        level_rows, centres = run_concurrently(
            spark, collect_levels if factors.text else list, collect_centres
        )
        levels = {
            name: sorted(level for factor, level in level_rows if factor == name)
            for name in factors.text
        }
        design = cls(levels, factors.numeric, centres)
        if len(design.terms) > max_terms:
            raise ValueError(
                f"the levels give over {max_terms} terms; group them, or raise {MATRIX_BYTES_SETTING}"
            )
        if None in centres or not all(levels.values()):
            raise ValueError("no row has all of its factors")
        return design

    def uncentred(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert a coefficient vector, or each column of a matrix, from centred terms to the original factors."""
        adjusted = coefficients.copy()
        adjusted[0] -= np.array(self.centres) @ coefficients[self.dense_terms[1:]]
        return adjusted

    def uncentred_covariance(self, covariance: np.ndarray) -> np.ndarray:
        return self.uncentred(self.uncentred(covariance).T)

    def uncentred_gram(self, gram: np.ndarray) -> np.ndarray:
        adjusted = gram.copy()
        for view in (adjusted, adjusted.T):
            view[self.dense_terms[1:]] += np.outer(self.centres, view[0])
        return adjusted

    @property
    def factors(self) -> Factors:
        return Factors(tuple(self.levels), tuple(self.numeric))

    @property
    def terms(self) -> list[str]:
        """The column names of the design matrix, in order."""
        indicators = (
            f"{name}={level}"
            for name, levels in self.levels.items()
            for level in levels[1:]
        )
        return [INTERCEPT, *indicators, *self.numeric]

    @property
    def dense_terms(self) -> list[int]:
        """The indices of the intercept and the numeric factors in ``terms``."""
        return [0, *range(len(self.terms) - len(self.numeric), len(self.terms))]

    @property
    def level_terms(self) -> list[dict[str, int]]:
        """Each level's index in ``terms``, per text factor. Baseline levels map to the sentinel ``len(terms)``."""
        indices, sentinel = count(1), len(self.terms)
        return [
            {level: next(indices) if i else sentinel for i, level in enumerate(levels)}
            for levels in self.levels.values()
        ]

    @property
    def shape(self) -> Shape:
        return tuple(map(len, self.levels.values())), len(self.numeric)

    def term_table(self, spark: SparkSession) -> DataFrame:
        return create_small_table(
            spark, enumerate(self.terms), "position int, term string"
        )

    def encoded(self, df: DataFrame) -> list[Column]:
        """Return the columns that ``DesignRows`` reads: one code per text factor and one double per numeric factor."""
        codes = (level_code(name, levels) for name, levels in self.levels.items())
        centred_columns = (
            numeric_value(df, name) - centre
            for name, centre in zip(self.numeric, self.centres)
        )
        return [
            *(code.alias(f"code_{index}") for index, code in enumerate(codes)),
            *(
                column.alias(f"number_{index}")
                for index, column in enumerate(centred_columns)
            ),
        ]

    def matrix(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and a dense ``features`` array whose metadata lists the ``terms``.

        ``rows`` should be the output of ``filter_complete_rows``.
        """

        def build_indicator_sql(code_col: str, num_levels: int) -> str:
            if num_levels <= _MAX_INLINE_LEVELS:
                return f"array({', '.join(f'double({code_col} <=> {level})' for level in range(1, num_levels))})"
            repeat_args = (
                f"0D, {code_col} - 1",
                f"1D, least({code_col}, 1)",
                f"0D, {num_levels - 1} - {code_col}",
            )
            return ", ".join(f"array_repeat({args})" for args in repeat_args)

        level_counts, numeric_count = self.shape
        arrays = [
            "array(1D)",
            *(
                build_indicator_sql(f"code_{i}", num_levels)
                for i, num_levels in enumerate(level_counts)
            ),
        ]
        arrays += (f"array(number_{i})" for i in range(numeric_count))
        features = expr(f"concat({', '.join(arrays)})").alias(
            "features", metadata={"terms": self.terms}
        )
        return rows.select(*keep, *self.encoded(rows)).select(*keep, features)


class DesignRows:
    """Computes products with one block's design matrix from the level codes, without materialising the indicators."""

    def __init__(self, shape: Shape, block: Block, rows: int):
        level_counts, numeric_count = shape
        self._dense = np.stack(
            [
                np.ones(rows),
                *(block[f"number_{index}"] for index in range(numeric_count)),
            ]
        )
        self._factors, self.size = [], 1
        for index, num_levels in enumerate(level_counts):
            terms = slice(self.size, self.size + num_levels - 1)
            self._factors.append(
                (block[f"code_{index}"].astype(np.intp), num_levels, terms)
            )
            self.size += num_levels - 1
        self._dense_terms = np.r_[0, self.size : self.size + numeric_count]
        self.size += numeric_count

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute the linear predictor ``X b``."""
        result = coefficients[self._dense_terms] @ self._dense
        for codes, _, terms in self._factors:
            result += np.append(0.0, coefficients[terms]).take(codes)
        return result

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted column sums ``X' w``."""
        sums = np.empty(self.size)
        sums[self._dense_terms] = self._dense @ weights
        for codes, num_levels, terms in self._factors:
            sums[terms] = np.bincount(codes, weights, num_levels)[1:]
        return sums

    def gram(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted Gram matrix ``X' diag(w) X``."""
        return self.grams(weights[None])[0]

    def grams(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``gram`` for each row of non-negative ``weights``, batched into one matrix product per level."""
        dense = np.ascontiguousarray(self._dense.T)
        half_grams = np.zeros((len(weights), self.size, self.size))
        dense_cells = np.ix_(self._dense_terms, self._dense_terms)
        chunk_size = math.ceil(_CACHED_NUMBERS / dense.shape[1])
        for half_gram, row_weights in zip(half_grams, weights):
            nonzero_rows, dense_gram = np.flatnonzero(row_weights != 0), 0.0
            for rows in (
                nonzero_rows[start : start + chunk_size]
                for start in range(0, len(nonzero_rows), chunk_size)
            ):
                scaled = dense.take(rows, axis=0)
                scaled *= np.sqrt(row_weights[rows])[:, None]
                dense_gram += scaled.T @ scaled
            half_gram[dense_cells] = dense_gram / 2
        weights_by_row = np.ascontiguousarray(weights.T)
        for codes, num_levels, terms in self._factors:
            order = codes.astype(np.min_scalar_type(num_levels)).argsort(kind="stable")
            _, *rows_by_level, _ = np.split(
                order, np.bincount(codes, minlength=num_levels).cumsum()
            )
            for term, rows in enumerate(rows_by_level, start=terms.start):
                half_grams[:, self._dense_terms, term] = weights_by_row.take(
                    rows, axis=0
                ).T @ dense.take(rows, axis=0)
                half_grams[:, term, term] = half_grams[:, 0, term] / 2
        for (codes, num_levels, terms), (
            other_codes,
            other_num_levels,
            other_terms,
        ) in combinations(self._factors, 2):
            pair_codes = codes * other_num_levels + other_codes
            for half_gram, row_weights in zip(half_grams, weights):
                crosstab = np.bincount(
                    pair_codes, row_weights, num_levels * other_num_levels
                )
                half_gram[terms, other_terms] = crosstab.reshape(
                    num_levels, other_num_levels
                )[1:, 1:]
        return half_grams + half_grams.transpose(0, 2, 1)


def generalised_inverse(gram: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a generalised inverse of a Gram matrix and its rank.

    The matrix is scaled first so that differences in units are not mistaken for collinearity.
    """
    norms = np.sqrt(np.diag(gram))
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(gram * scale * scale[:, None])
    is_nonzero = eigenvalues > 1e-11 * eigenvalues[-1]
    basis = eigenvectors[:, is_nonzero] * scale[:, None]
    return basis / eigenvalues[is_nonzero] @ basis.T, int(is_nonzero.sum())
