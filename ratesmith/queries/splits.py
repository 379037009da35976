"""Train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratesmith.operators import split
from ratesmith.operators.draws import assign_folds
from ratesmith.plans.preparation import STUDY_SPLIT
from ratesmith.sources.tables import read_table


def policy_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booked periods to one row per policy with positive exposure, and compute its claim frequency."""
    return split.policy_frequency(read_table(spark, data_dir, "policy_periods"))


def frequency_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign policies with positive exposure to the finest frequency strata that allow a 20% test set."""
    policies = split.policy_totals(
        read_table(spark, data_dir, "policy_periods")
    ).filter("exposure > 0")
    strata = split.choose_strata(policies)
    columns = {
        "stratum": strata.stratum,
        "quantiles_used": lit(strata.quantiles_used).cast("int"),
    }
    return policies.select(
        "idpol", "frequency", *(expr.alias(name) for name, expr in columns.items())
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split policies with positive exposure exactly 80/20, stratified by whether they have a claim."""
    return split.stratified_split(read_table(spark, data_dir, "policies")).select(
        "idpol", "stratum", "set_name"
    )


def matched_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split booked periods into train and test sets with matching claim frequencies, grouped by policy."""
    periods, _ = split.matched_split(read_table(spark, data_dir, "policy_periods"))
    return periods.select("idpol", "period_start", "claimnb", "exposure", "set_name")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try up to 300 random splits to match train/test frequencies within 0.002; report the selected split's balance."""
    selected_split = split.find_matched_split(
        policy_frequency(spark, data_dir), STUDY_SPLIT
    )
    return selected_split.report.to_frame(spark).drop("strata")


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign policies to five folds of equal size."""
    return assign_folds(read_table(spark, data_dir, "policies").select("idpol"))
