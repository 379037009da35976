"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from ratesmith.functions.caps import MODELLING_CAP, STANDARD_CAPS
from ratesmith.models.boosting.ensemble import open_trees
from ratesmith.models.linear import LinearModel
from ratesmith.models.tweedie_glm import fit_tweedie_glm
from ratesmith.operators.mart import loss_columns
from ratesmith.plans.inputs import read_labelled, read_mart
from ratesmith.queries.jobs import MART_FIGURES
from ratesmith.sources.storage import ScratchFolder
from ratesmith.sources.tables import read_table
from ratesmith.streaming.claims import (
    capped_claims_job,
    claim_totals_job,
    late_claims_job,
)
from ratesmith.streaming.experience import monthly_frequency_job, pure_premium_job
from ratesmith.streaming.job import read_stream
from ratesmith.streaming.quotes import pricing_job, regression_pricing_job


def stream_cap_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap newly reported claims and store them without duplicates."""
    claims = capped_claims_job(
        read_stream(spark, data_dir, "late_claims"), ScratchFolder(spark).path
    ).catch_up()
    return claims.select(
        "claim_id", "idpol", "reported_at", *loss_columns(STANDARD_CAPS)
    )


def stream_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running loss totals per policy, uncapped and at two claim caps."""
    claims = read_stream(spark, data_dir, "claims")
    return claim_totals_job(
        claims, ScratchFolder(spark).path, [100_000, 1_000_000]
    ).catch_up()


def mart_merge_late_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart and merge late-reported claims into it."""
    mart = read_mart(spark, data_dir, [MODELLING_CAP])
    late_claims = read_stream(spark, data_dir, "late_claims")
    return (
        late_claims_job(mart, late_claims, ScratchFolder(spark).path)
        .catch_up()
        .select("idpol", *MART_FIGURES)
    )


def stream_one_way_pure_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the capped pure premium per region as claims arrive."""
    policies = read_table(spark, data_dir, "policies")
    claims = read_stream(spark, data_dir, "claims")
    return pure_premium_job(policies, claims, ScratchFolder(spark).path).catch_up()


def stream_monthly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update claim frequency by coverage month and area as policy periods are booked."""
    return monthly_frequency_job(
        read_stream(spark, data_dir, "policy_periods"), ScratchFolder(spark).path
    ).catch_up()


def stream_score_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming quotes with a Tweedie GLM that is fitted once."""

    def fit_model() -> LinearModel:
        return fit_tweedie_glm(read_labelled(spark, data_dir)).model

    job = regression_pricing_job(
        read_stream(spark, data_dir, "quotes"), fit_model, ScratchFolder(spark).path
    )
    return job.catch_up().drop("quoted_at")


def stream_score_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming quotes and score them with the stored tree ensemble."""
    trees = open_trees(read_table(spark, data_dir, "tariff_trees"))
    return pricing_job(
        read_stream(spark, data_dir, "quotes"), trees, ScratchFolder(spark).path
    ).catch_up()
