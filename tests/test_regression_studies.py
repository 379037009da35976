"""Test cap and power selection, the frequency-severity model and the refined GLM against dense reference models."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from ratesmith.models.refined_glm import RARE_LEVELS, RefinedModel, fit_refined_glm
from ratesmith.plans.reports import read_report
from ratesmith.queries import regressions
from ratesmith.schema import Factors
from ratesmith.sources.tables import read_table, create_small_table
from tests import dense_models as dense


def test_selected_cap_best_predicts_uncapped_losses_out_of_fold(
    spark, medium_dir, tmp_path
):
    result = (
        regressions.select_loss_cap(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("cap_label")
    )
    train = dense.complete_cases(dense.read_policies(medium_dir, cap=10**15))
    x = dense.design(train).to_numpy()
    exposure = train.exposure.to_numpy()
    folds = train.idpol.to_numpy() % 5
    for label, cap in {"1": 1, "50K": 50_000}.items():
        y = dense.complete_cases(dense.read_policies(medium_dir, cap=cap)).y.to_numpy()
        y_pred = np.zeros(len(train))
        for val_mask in (folds == fold for fold in range(5)):
            means = np.exp(x @ dense.tweedie_regression(x[~val_mask], y[~val_mask]))
            y_pred[val_mask] = (
                means[val_mask]
                * (exposure * train.y)[~val_mask].sum()
                / (exposure * means)[~val_mask].sum()
            )
        assert result.cv_loss[label] == pytest.approx(
            dense.mean_loss(train, y_pred, 1.85), rel=1e-9
        )
    assert len(result) == 16 and set(result.scored_policies) == {len(train)}
    assert result.cv_loss[result.is_best].item() <= 1.000001 * result.cv_loss.min()
    assert (
        read_report(spark, tmp_path, "cap_comparison")
        .where("size(unconverged_folds) > 0")
        .isEmpty()
    )


def test_power_profile_finds_maximum_likelihood_dispersion(spark, medium_dir):
    result = (
        regressions.tweedie_power_profile(spark, medium_dir)
        .toPandas()
        .set_index("power_percent")
        .sort_index()
    )
    train = dense.complete_cases(dense.read_policies(medium_dir))
    x = dense.design(train).to_numpy()
    y = train.y.to_numpy()
    assert result.index.tolist() == list(range(120, 191, 5)) and set(result.n) == {
        len(train)
    }
    assert result.index[result.is_best].tolist() == [result.log_likelihood.idxmax()]
    for percent in (120, 190):
        power, estimate = percent / 100, result.loc[percent]
        means = np.exp(x @ dense.tweedie_regression(x, y, power))
        loglik_below, loglik, loglik_above = (
            sum(
                dense.tweedie_log_density(*pair, estimate.dispersion * scale, power)
                for pair in zip(y, means)
            )
            for scale in (0.9999, 1, 1.0001)
        )
        assert (
            estimate.log_likelihood == pytest.approx(loglik, rel=1e-9)
            and loglik_below < loglik > loglik_above
        )


def test_frequency_and_severity_match_dense_poisson_and_gamma_fits(
    spark, medium_dir, tmp_path
):
    result = (
        regressions.frequency_severity_model(spark, medium_dir, str(tmp_path))
        .orderBy("idpol")
        .toPandas()
    )
    with_exposure = dense.complete_cases(dense.read_policies(medium_dir)).query(
        "exposure > 0"
    )
    with_claims = with_exposure.query("claimnb > 0")
    holdout = dense.read_policies(medium_dir, "holdout_")

    def fit_and_predict(train, totals, weights, power):
        y = (totals / weights).to_numpy()
        weights = weights.to_numpy()
        beta = dense.tweedie_regression(
            dense.design(train).to_numpy(), y, power, weights
        )
        return np.exp(dense.design(holdout, train).to_numpy() @ beta)

    frequency = fit_and_predict(
        with_exposure, with_exposure.claimnb, with_exposure.exposure, 1
    )
    severity = fit_and_predict(
        with_claims, with_claims.y * with_claims.exposure, with_claims.claimnb, 2
    )
    assert_allclose(
        result.T, [holdout.idpol, frequency, severity, frequency * severity], rtol=1e-8
    )
    for name in ("frequency", "severity"):
        assert read_report(spark, tmp_path, f"{name}_summary").first().converged
        assert (
            read_report(spark, tmp_path, f"{name}_coefficients")
            .where("std_error IS NULL")
            .isEmpty()
        )


def test_refined_glm_fits_piecewise_linear_effect_and_interaction(spark):
    policies_df = spark.range(4900).selectExpr(
        "id AS idpol",
        "if(id < 6, string(id), 'main') AS area",
        "id % 7 AS a",
        "id div 7 % 7 AS b",
        "1D AS exposure",
    )
    train_df = policies_df.selectExpr(
        "*", "exp(5 + 0.3 * abs(a - 3) + 0.05 * a * b) AS y"
    )
    fit = fit_refined_glm(
        train_df, Factors(("area",), ("a", "b")), penalties=(0.001, 1e6)
    )
    assert fit.model.penalty == 0.001 and list(
        fit.model.regression.effects["area_group"]
    ) == [RARE_LEVELS, "main"]
    scored_pdf = fit.model.transform(train_df).toPandas()
    assert_allclose(scored_pdf.prediction, scored_pdf.y, rtol=1e-3)
    rows = [
        ("main", 99, 0),
        ("main", 6, 0),
        ("new", 1, 1),
        (None, 1, 1),
        ("main", None, 1),
    ]
    policies_df = create_small_table(spark, rows, "area string, a int, b int")
    predictions = [row.prediction for row in fit.model.transform(policies_df).collect()]
    assert predictions[0] == predictions[1] and predictions[2:] == [None] * 3


def test_refined_glm_is_saved_and_generalises_to_holdout(spark, large_dir, tmp_path):
    result = (
        regressions.refined_glm_study(spark, large_dir, str(tmp_path))
        .orderBy("idpol")
        .toPandas()
    )
    train = dense.complete_cases(dense.read_policies(large_dir))
    holdout = dense.read_policies(large_dir, "holdout_")
    assert (
        result.idpol.tolist()
        == holdout.idpol[dense.design(holdout, train).notna().all(axis=1)].tolist()
    )
    plain_loss, refined_loss = (
        dense.mean_loss(result, result[name], 1.85)
        for name in ("pred_plain", "pred_refined")
    )
    # On a portfolio of this size, the improvement is smaller than the noise from a few large claims.
    assert refined_loss <= 1.02 * plain_loss
    assert_allclose(
        read_report(spark, tmp_path, "refined_holdout_losses").first(),
        [plain_loss, refined_loss],
    )

    model = RefinedModel.load(spark, tmp_path / "models" / "refined_glm")
    assert (
        model.penalty
        == read_report(spark, tmp_path, "refined_penalties")
        .orderBy("cv_loss")
        .first()
        .penalty
    )
    rescored_df = model.transform(
        read_table(spark, large_dir, "holdout_policies")
    ).dropna(subset="prediction")
    assert_allclose(
        rescored_df.orderBy("idpol").select("prediction").toPandas().prediction,
        result.pred_refined,
    )
