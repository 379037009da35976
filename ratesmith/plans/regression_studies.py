"""Jobs that evaluate the baseline Tweedie GLM's assumptions: loss cap, variance power, single target and linearity.

Each job takes marts, writes models and reports to ``output_dir`` and returns its main table, read back from storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from ratesmith.functions.caps import MODELLING_CAP, Cap, pure_premium_column
from ratesmith.models.frequency_severity import fit_frequency_severity
from ratesmith.models.glm_selection import compare_caps, power_profile
from ratesmith.models.linear import save_fit
from ratesmith.models.refined_glm import fit_refined_glm
from ratesmith.models.tweedie_glm import GLM_POWER, fit_tweedie_glm
from ratesmith.operators.tariffs import mean_tweedie_loss
from ratesmith.plans.reports import model_path, write_report
from ratesmith.schema import EXPOSURE, POLICY_KEY, RATING_FACTORS, TARGET, Factors
from ratesmith.session import run_concurrently
from ratesmith.sources.storage import own_scratch, write_table


@own_scratch()
def choose_cap(
    mart: DataFrame, output_dir: str, factors: Factors = RATING_FACTORS
) -> DataFrame:
    """Write ``cap_comparison``: the out-of-fold loss per cap, the selected cap, and the fits that did not converge."""
    return write_report(compare_caps(mart, factors), output_dir, "cap_comparison")


@own_scratch()
def estimate_power(
    mart: DataFrame,
    output_dir: str,
    factors: Factors = RATING_FACTORS,
    cap: Cap = MODELLING_CAP,
) -> DataFrame:
    """Write ``power_profile``: the maximum likelihood for each variance power."""
    return write_report(
        power_profile(mart, factors, pure_premium_column(cap)),
        output_dir,
        "power_profile",
    )


@own_scratch()
def price_in_two_parts(
    train: DataFrame,
    risks: DataFrame,
    output_dir: str,
    factors: Factors = RATING_FACTORS,
    cap: Cap = MODELLING_CAP,
) -> DataFrame:
    """Score ``risks`` with a frequency-severity model. Each regression's summary reports whether it converged."""
    spark = train.sparkSession
    fits = fit_frequency_severity(train, factors, cap)
    for name, fit in {"frequency": fits.frequency, "severity": fits.severity}.items():
        save_fit(spark, fit, model_path(output_dir, name))
        write_report(fit.coefficient_table(spark), output_dir, f"{name}_coefficients")
        write_report(fit.summary(spark), output_dir, f"{name}_summary")
    prices = fits.transform(risks).select(
        POLICY_KEY, "pred_frequency", "pred_severity", "pred_pure_premium"
    )
    return write_table(prices, output_dir, "two_part_prices")


@own_scratch()
def refine_and_compare(
    train: DataFrame,
    holdout: DataFrame,
    output_dir: str,
    factors: Factors = RATING_FACTORS,
    cap: Cap = MODELLING_CAP,
) -> DataFrame:
    """Fit the baseline and refined GLMs on ``train`` and evaluate both on the scorable holdout policies."""
    spark = train.sparkSession
    target = pure_premium_column(cap)
    baseline_fit, refined_fit = run_concurrently(
        spark,
        lambda: fit_tweedie_glm(train, factors, target),
        lambda: fit_refined_glm(train, factors, target),
    )
    refined_fit.model.save(spark, model_path(output_dir, "refined_glm"))
    write_report(refined_fit.penalty_table, output_dir, "refined_penalties")
    write_report(
        refined_fit.model.regression.rating_table(spark),
        output_dir,
        "refined_relativities",
    )

    pred_columns = {"plain": "pred_plain", "refined": "pred_refined"}
    scored_df = refined_fit.model.transform(
        baseline_fit.model.transform(holdout, "pred_plain"), "pred_refined"
    )
    scored_df = scored_df.select(
        POLICY_KEY, EXPOSURE, col(target).alias(TARGET), *pred_columns.values()
    )
    eval_df = write_table(
        scored_df.filter(isnotnull("pred_plain")), output_dir, "refined_holdout"
    )
    losses = (
        mean_tweedie_loss(col(column), GLM_POWER).alias(f"{name}_loss")
        for name, column in pred_columns.items()
    )
    write_report(eval_df.agg(*losses), output_dir, "refined_holdout_losses")
    return eval_df
