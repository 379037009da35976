"""Tests for per-pass feature expansion in the refined GLM and Gram matrix computation shared across regressions."""

import numpy as np
from numpy.testing import assert_allclose

from ratesmith.models import refined_glm
from ratesmith.models.blocks import Blocks
from ratesmith.models.design import DesignRows
from ratesmith.models.refined_glm import (
    FeatureExpansion,
    fit_refined_glm,
    numeric_terms,
)
from ratesmith.schema import Factors


def test_fitting_and_scoring_compute_the_same_terms(spark):
    df = spark.range(50).selectExpr(
        "double(id - 5) AS age", "3D AS doors", "id % 7 / 2 AS power"
    )
    expansion = FeatureExpansion(
        {"age": [0, 10, 12, 40], "doors": [3], "power": [0, 1, 3]},
        {},
        [["age", "power"]],
    )
    expanded_df, terms = expansion.with_terms(df)
    expanded_pdf = expanded_df.toPandas()
    block = {
        f"factor_{i}": expanded_pdf[name].to_numpy()
        for i, name in enumerate(df.columns)
    }
    actual = numeric_terms(expansion.knots, expansion.interactions, block)
    assert_allclose(actual, expanded_pdf[list(terms.numeric)].T, atol=1e-15)


def test_expanded_terms_are_not_cached(spark, monkeypatch):
    cached_columns = []
    monkeypatch.setattr(
        refined_glm,
        "Blocks",
        lambda rows, spread: cached_columns.append(rows.columns) or Blocks(rows),
    )
    columns = (
        "id AS idpol",
        "id % 31 AS age",
        "id % 17 AS power",
        "1D AS exposure",
        "id % 5 * 9D AS y",
    )
    fit = fit_refined_glm(
        spark.range(600).selectExpr(*columns),
        Factors(numeric=("age", "power")),
        penalties=[1.0],
    )
    assert [len(knots) for knots in fit.model.refinement.knots.values()] == [7, 7]
    assert cached_columns == [["factor_0", "factor_1", "y", "exposure", "fold"]]


def test_gram_matrices_match_dense_computation():
    rng, num_rows = np.random.default_rng(1), 30_000
    block = {
        "code_0": rng.choice([0, 1, 3], num_rows),
        "code_1": rng.integers(3, size=num_rows),
    }
    block |= {
        "code_2": np.zeros(num_rows, int),
        "number_0": rng.normal(size=num_rows),
        "number_1": rng.random(num_rows),
    }
    indicators = np.eye(4)[block["code_0"], 1:], np.eye(3)[block["code_1"], 1:]
    design_matrix = np.column_stack(
        [np.ones(num_rows), *indicators, block["number_0"], block["number_1"]]
    )
    weights = rng.random((3, num_rows)) * (
        rng.random((3, num_rows)) < [[1], [0.5], [0]]
    )
    grams = DesignRows(((4, 3, 1), 2), block, num_rows).grams(weights)
    assert_allclose(
        grams, [design_matrix.T * w @ design_matrix for w in weights], atol=1e-8
    )
