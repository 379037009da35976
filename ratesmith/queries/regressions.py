"""OLS and Tweedie regressions of the capped pure premium on the nine rating factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratesmith.functions.caps import MODELLING_CAP
from ratesmith.models import diagnostics
from ratesmith.models.least_squares import fit_least_squares
from ratesmith.models.linear import LinearModel
from ratesmith.models.tweedie_glm import (
    fit_tweedie_glm,
    out_of_fold_predictions,
    relativities_by_cap,
)
from ratesmith.operators import tariffs
from ratesmith.operators.lift import lift_table
from ratesmith.operators.lorenz import FLAT, Comparison, gini_indices
from ratesmith.plans import regression_studies
from ratesmith.plans.inputs import read_labelled, read_mart
from ratesmith.plans.modelling import report_unscorable
from ratesmith.session import run_concurrently
from ratesmith.sources.storage import output_or_scratch
from ratesmith.sources.tables import read_table


def _residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = read_labelled(spark, data_dir)
    return diagnostics.residuals(fit_least_squares(policies), policies)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each OLS coefficient with its t-test and 95% confidence interval."""
    return fit_least_squares(read_labelled(spark, data_dir)).coefficient_table(spark)


def ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS goodness-of-fit statistics."""
    return fit_least_squares(read_labelled(spark, data_dir)).summary(spark)


def ols_residual_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the OLS residuals for normality and serial correlation."""
    policies = read_labelled(spark, data_dir)
    fit = fit_least_squares(policies)
    return diagnostics.residual_tests(fit, diagnostics.residuals(fit, policies))


def ols_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual, leverage and influence of each policy in the OLS fit."""
    policies = read_labelled(spark, data_dir)
    return diagnostics.influence(fit_least_squares(policies), policies)


def most_influential_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five policies with the greatest influence on the OLS fit."""
    return diagnostics.most_influential(ols_influence(spark, data_dir))


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot data for all studentized residuals."""
    return diagnostics.normal_qq(ols_influence(spark, data_dir))


def residual_spread_by_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise residual spread in twenty buckets of fitted values to check for heteroscedasticity."""
    return diagnostics.spread_by_fitted(_residuals(spark, data_dir))


def lowest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten lowest OLS predictions."""
    return diagnostics.lowest_predictions(_residuals(spark, data_dir))


def negative_prediction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the portfolio with a negative OLS prediction."""
    return diagnostics.negative_prediction_share(_residuals(spark, data_dir))


def tweedie_glm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Tweedie coefficient with its z-test and 95% confidence interval. Logs iterations and convergence."""
    return fit_tweedie_glm(read_labelled(spark, data_dir)).coefficient_table(spark)


def glm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Tweedie GLM's deviance, dispersion and degrees of freedom."""
    return (
        fit_tweedie_glm(read_labelled(spark, data_dir)).summary(spark).drop("converged")
    )


def glm_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Tweedie GLM's full log-likelihood and pseudo R-squared."""
    policies = read_labelled(spark, data_dir)
    return fit_tweedie_glm(policies).likelihood(policies)


def glm_weighted_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a multiplicative rating table from an exposure-weighted Tweedie GLM."""
    return fit_tweedie_glm(
        read_labelled(spark, data_dir), weight="exposure"
    ).model.rating_table(spark)


def glm_by_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the Tweedie GLM under all sixteen cap scenarios to check which relativities are stable."""
    return relativities_by_cap(read_mart(spark, data_dir))


def glm_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold Tweedie prediction for each complete case in the training set."""
    return out_of_fold_predictions(read_labelled(spark, data_dir))


def select_loss_cap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the large-loss cap whose Tweedie GLM best predicts the uncapped losses out of fold."""
    comparison = regression_studies.choose_cap(
        read_mart(spark, data_dir), output_or_scratch(spark, output_dir)
    )
    return comparison.drop("unconverged_folds")


def tweedie_power_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the portfolio's variance power by profile likelihood over the range 1.2 to 1.9."""
    mart = read_mart(spark, data_dir, [MODELLING_CAP])
    return regression_studies.estimate_power(mart, output_or_scratch(spark, output_dir))


def frequency_severity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout by multiplying Poisson frequency and gamma severity predictions."""
    mart = read_mart(spark, data_dir, [MODELLING_CAP])
    risks = read_table(spark, data_dir, "holdout_policies")
    return regression_studies.price_in_two_parts(
        mart, risks, output_or_scratch(spark, output_dir)
    )


def refined_glm_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout with the baseline Tweedie GLM and a penalised GLM with nonlinear and interaction terms."""
    train, holdout = (
        read_mart(spark, data_dir, [MODELLING_CAP], is_holdout)
        for is_holdout in (False, True)
    )
    return regression_studies.refine_and_compare(
        train, holdout, output_or_scratch(spark, output_dir)
    )


def _fit_ols_and_glm(spark: SparkSession, data_dir: str) -> list[LinearModel]:
    policies = read_labelled(spark, data_dir)
    fits = run_concurrently(
        spark, lambda: fit_least_squares(policies), lambda: fit_tweedie_glm(policies)
    )
    return [fit.model for fit in fits]


def score_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout with OLS and the Tweedie GLM. Unscorable policies get null predictions and are reported."""
    (ols, glm), holdout = _fit_ols_and_glm(spark, data_dir), read_table(
        spark, data_dir, "holdout_policies"
    )
    report_unscorable(glm, holdout, output_or_scratch(spark, output_dir))
    return holdout.select(
        "idpol",
        ols.prediction(holdout).alias("pred_ols"),
        glm.prediction(holdout).alias("pred_glm"),
    )


def unscorable_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holdout policies that the regressions cannot score, with each factor that prevents scoring."""
    model = fit_least_squares(read_labelled(spark, data_dir)).model
    return model.unscorable(read_table(spark, data_dir, "holdout_policies"))


def _scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    (ols, glm), holdout = _fit_ols_and_glm(spark, data_dir), read_labelled(
        spark, data_dir, holdout=True
    )
    return holdout.withColumns(
        {"ols": ols.prediction(holdout), "glm": glm.prediction(holdout)}
    )


def holdout_lift_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-sample lift of both regressions by exposure-weighted decile."""
    lift_df = lift_table(_scored_holdout(spark, data_dir), ["ols", "glm"])
    return lift_df.select(
        "model",
        "decile",
        "exposure",
        "actual_pp",
        "pred_pp",
        "actual_lift",
        "pred_lift",
    )


def holdout_gini_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout Gini indices for both regressions, against a flat premium and against each other."""
    comparisons = [
        Comparison(FLAT, "ols"),
        Comparison(FLAT, "glm"),
        Comparison("glm", "ols"),
    ]
    gini_df = gini_indices(_scored_holdout(spark, data_dir), comparisons)
    return gini_df.select(
        col("challenger").alias("model"), "baseline", "policy_count", "gini"
    )


def flat_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the training portfolio's flat premium to every holdout policy as a baseline."""
    premium = tariffs.flat_premium(read_mart(spark, data_dir, caps=())).scalar()
    holdout = read_table(spark, data_dir, "holdout_policies").select(
        "idpol", "exposure", premium.alias("flat_premium")
    )
    return holdout.withColumn("expected_loss", col("flat_premium") * col("exposure"))
