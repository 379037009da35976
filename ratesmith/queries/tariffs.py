"""Queries that evaluate the rating system's tariffs against actual losses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratesmith.functions.caps import MODELLING_CAP, loss_column
from ratesmith.functions.columns import as_factor_level
from ratesmith.operators import lift, lorenz, tariffs
from ratesmith.operators.lorenz import FLAT, Comparison
from ratesmith.plans.inputs import read_labelled, read_mart
from ratesmith.schema import TARIFFS
from ratesmith.sources.storage import materialize
from ratesmith.sources.tables import read_table

_PROPOSAL = Comparison("current_premium", "new_premium")


def _rated_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled(spark, data_dir).join(
        read_table(spark, data_dir, "premiums"), "idpol"
    )


def weighted_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each policy to an exposure-weighted decile of the banded premium."""
    scores = (
        read_table(spark, data_dir, "premiums")
        .select("idpol", col("banded_premium").alias("score"))
        .dropna()
    )
    exposures = read_table(spark, data_dir, "policies").select("idpol", "exposure")
    return lift.weighted_groups(materialize(scores.join(exposures, "idpol")), "score")


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted loss by exposure-weighted decile for each tariff."""
    lift_df = lift.lift_table(_rated_policies(spark, data_dir), TARIFFS)
    metrics = (
        "exposure",
        "actual_loss",
        "pred_loss",
        "actual_pp",
        "pred_pp",
        "actual_lift",
        "pred_lift",
    )
    return lift_df.select(
        col("model").alias("tariff"),
        "decile",
        *metrics,
        "portfolio_actual_pp",
        "portfolio_pred_pp"
    )


def double_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual, current and proposed lift by decile of the proposed-to-current premium ratio."""
    lift_df = lift.double_lift_table(_rated_policies(spark, data_dir), *_PROPOSAL)
    return lift_df.select(
        "decile", "policy_count", "exposure", "actual_lift", "current_lift", "new_lift"
    )


def approx_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proposed tariff's lift table using approximate decile boundaries."""
    lift_df = lift.approx_lift_table(_rated_policies(spark, data_dir), "new_premium")
    return lift_df.select(
        "decile",
        "upper_cut",
        "exposure",
        "actual_pp",
        "pred_pp",
        "actual_lift",
        "pred_lift",
    )


def _proposal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return lorenz.lorenz_curves(_rated_policies(spark, data_dir), [_PROPOSAL])


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ordered Lorenz curve of the proposed tariff against the current one."""
    return _proposal_curve(spark, data_dir).select(
        "position", "idpol", "p_dist", "l_dist"
    )


def lorenz_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 10% of the proposed tariff's Lorenz curve for plotting, keeping the full curve's Gini index."""
    sample = lorenz.sample_curve(
        _proposal_curve(spark, data_dir).drop("idpol", "ratio")
    )
    return sample.select("sample_no", "position", "p_dist", "l_dist", "gini")


def approx_lorenz_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the proposed tariff's Lorenz curve (101 points) and Gini index without a global sort."""
    return lorenz.approx_lorenz_curve(_rated_policies(spark, data_dir), _PROPOSAL)


def gini_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gini indices against flat and tariff baselines. The additive tariff can be negative, so is not a baseline."""
    baselines = (FLAT, "current_premium", "new_premium", "banded_premium")
    pairs = [
        Comparison(baseline, tariff)
        for baseline in baselines
        for tariff in TARIFFS
        if tariff != baseline
    ]
    return lorenz.gini_indices(_rated_policies(spark, data_dir), pairs)


def gini_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini index of the proposed tariff against the current one for each region."""
    policies = _rated_policies(spark, data_dir).withColumn(
        "region", as_factor_level("region")
    )
    return lorenz.gini_indices(policies, [_PROPOSAL], by=["region"]).select(
        "region", "policy_count", "gini"
    )


def actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected loss by factor level for the current and proposed tariffs."""
    rated_df = read_mart(spark, data_dir, [MODELLING_CAP]).join(
        read_table(spark, data_dir, "premiums"), "idpol"
    )
    premium_columns = {"current": "current_premium", "new": "new_premium"}
    return tariffs.actual_vs_expected(
        rated_df, premium_columns, loss_column(MODELLING_CAP)
    )


def tweedie_nloglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tariff's Tweedie loss for variance powers from 1.2 to 1.9."""
    powers = [percent / 100 for percent in range(120, 195, 5)]
    losses = tariffs.tweedie_losses(_rated_policies(spark, data_dir), TARIFFS, powers)
    return losses.selectExpr(
        "tariff", "int(round(100 * power)) AS power_percent", "policy_count", "loss"
    )
