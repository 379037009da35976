"""Queries that build, validate and profile capped losses and the policy mart."""

from pyspark.sql import DataFrame, SparkSession

from ratesmith.operators import experience, mart, profile
from ratesmith.operators.combine import union_with_source
from ratesmith.plans.inputs import read_mart, read_portfolio
from ratesmith.schema import RATING_FACTORS, TARIFFS
from ratesmith.sources.tables import read_table


def cap_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the fifteen standard caps to every claim."""
    return mart.cap_claims(read_table(spark, data_dir, "claims"))


def claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the uncapped and capped claim amounts by policy ID."""
    return mart.claim_totals(read_table(spark, data_dir, "claims"))


def policy_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full mart: every policy with its frequency, and its loss, severity and pure premium per cap."""
    return read_mart(spark, data_dir)


def select_capped_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's loss under five cap scenarios, specified in analyst notation such as ``2MM``."""
    losses = mart.policy_losses(*read_portfolio(spark, data_dir))
    return mart.select_capped_losses(losses, [None, 100_000, "25 k", "1m", "2MM"])


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five policies by ID with their uncapped losses and targets."""
    return mart.preview_mart(*read_portfolio(spark, data_dir))


def largest_pure_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty highest pure premiums, the outliers that motivate capping."""
    return mart.largest_pure_premiums(*read_portfolio(spark, data_dir))


def claim_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the policy IDs whose claim counts differ between the policy and claim tables."""
    return mart.reconcile_claim_counts(*read_portfolio(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report policy ID uniqueness and duplicate counts for three input tables."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("policies", "claims", "policy_periods")
    }
    return union_with_source(
        {name: profile.key_uniqueness(df) for name, df in tables.items()}, "table_name"
    )


def mart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and completeness of each mart column."""
    return profile.column_profile(read_mart(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of each numeric mart column."""
    return profile.numeric_summary(read_mart(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric rating factors."""
    return profile.correlation_matrix(
        read_table(spark, data_dir, "policies"), RATING_FACTORS.numeric
    )


def portfolio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio-level frequency, uncapped severity and uncapped pure premium."""
    return experience.portfolio_metrics(read_mart(spark, data_dir, caps=()))


def cap_scenario_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each cap reduces total loss and the target's standard deviation."""
    return experience.cap_scenario_study(*read_portfolio(spark, data_dir))


def cap_sensitivity_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relativity of each categorical factor level under each cap."""
    return experience.cap_sensitivity(
        mart.policy_losses(*read_portfolio(spark, data_dir))
    )


def approx_quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of the continuous inputs using sketches."""
    columns = {
        "claims": ["claimamount"],
        "policy_periods": ["exposure", "density"],
        "premiums": TARIFFS,
    }
    tables = {name: read_table(spark, data_dir, name) for name in columns}
    summaries = {
        name: profile.approx_quantile_summary(df, columns[name])
        for name, df in tables.items()
    }
    return union_with_source(summaries, "table_name").drop("table_name")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of ``policy_periods``."""
    return profile.approx_distinct_profile(
        read_table(spark, data_dir, "policy_periods")
    )
