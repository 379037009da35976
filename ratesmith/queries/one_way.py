"""One-way analyses of claims experience by rating factor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratesmith.operators import quantiles
from ratesmith.operators.experience import level_mix
from ratesmith.operators.one_way import (
    approx_one_way_frequency,
    one_way,
    with_error_bands,
)
from ratesmith.plans.inputs import read_mart
from ratesmith.schema import EXPOSURE_DECIMALS, RATING_FACTORS
from ratesmith.sources.tables import read_table


def _level_report(one_way_df: DataFrame, metric: str, *total_columns: str) -> DataFrame:
    return with_error_bands(one_way_df).select(
        "level",
        "level_rank",
        "exposure",
        "claimnb",
        *total_columns,
        col("metric").alias(metric),
        "std_error",
        "band_low",
        "band_high",
        col("portfolio_metric").alias(f"portfolio_{metric}"),
    )


def one_way_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim frequency by vehicle brand over all policy periods, including cancellations."""
    periods = read_table(spark, data_dir, "policy_periods")
    return _level_report(
        one_way(periods, "vehbrand", "frequency", exposure_decimals=EXPOSURE_DECIMALS),
        "frequency",
    )


def one_way_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim severity by region, with each claim capped at 100,000."""
    one_way_df = one_way(
        read_mart(spark, data_dir, [100_000]), "region", "severity", cap=100_000
    )
    return _level_report(one_way_df, "severity", "loss", "rated_policies")


def one_way_pure_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pure premium by area, with each claim capped at 1,000,000."""
    one_way_df = one_way(
        read_mart(spark, data_dir, [1_000_000]), "area", "pure premium", cap=1_000_000
    )
    return _level_report(one_way_df, "pure_premium", "loss", "rated_policies")


def one_way_binned_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim frequency by ``drivage`` bin, with error bands of one to three standard errors."""
    one_way_df = with_error_bands(
        one_way(read_table(spark, data_dir, "policies"), "drivage", " frequency "),
        bands=3,
    )
    level_columns = (
        "level_rank",
        "band",
        "lower_edge",
        "upper_edge",
        "exposure",
        "claimnb",
    )
    return one_way_df.select(
        *level_columns,
        "metric",
        "std_error",
        "band_low",
        "band_high",
        "portfolio_metric",
    )


def one_way_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uncapped pure premium by level for all nine rating factors."""
    one_way_df = one_way(
        read_mart(spark, data_dir, caps=()), RATING_FACTORS.names, "pure premium"
    )
    renamed_df = one_way_df.withColumnsRenamed(
        {"metric": "pure_premium", "portfolio_metric": "portfolio_pure_premium"}
    )
    return renamed_df.drop("label", "rated_policies", "unweighted_mean")


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each numeric rating factor into up to twelve bins with roughly equal policy counts."""
    return quantiles.quantile_bins(
        read_table(spark, data_dir, "policies"), RATING_FACTORS.numeric
    )


def approx_one_way_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim frequency over all policy periods in up to twelve approximate quantile bins per numeric factor."""
    return approx_one_way_frequency(
        read_table(spark, data_dir, "policy_periods"), RATING_FACTORS.numeric
    )


def holdout_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout and training portfolios by factor level."""
    return level_mix(
        read_table(spark, data_dir, "policies"),
        read_table(spark, data_dir, "holdout_policies"),
    )
