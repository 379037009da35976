"""Feature preparation for training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from ratesmith.models.design import Design, filter_complete_rows
from ratesmith.operators import features
from ratesmith.plans.inputs import read_labelled
from ratesmith.schema import RATING_FACTORS
from ratesmith.sources.tables import read_table


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of each categorical factor from the training policies."""
    return features.category_levels(read_table(spark, data_dir, "policies"))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the features, label, weight and base score for boosted trees."""
    return features.training_frame(read_labelled(spark, data_dir))


def scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw quotes into features consistent with the training vocabulary."""
    quotes = read_table(spark, data_dir, "quotes").drop("quoted_at")
    return features.scoring_frame(quotes, category_levels(spark, data_dir))


def quote_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each factor, the quote values that cleaning would replace."""
    return features.audit_inputs(
        read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "policies")
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix from complete cases. Term names are stored in the ``features`` column metadata."""
    complete_df = filter_complete_rows(read_labelled(spark, data_dir), RATING_FACTORS)
    return Design.learn(complete_df).matrix(complete_df, keep=["idpol", "y"])


def design_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and name of each design matrix term."""
    return Design.learn(
        filter_complete_rows(read_table(spark, data_dir, "policies"), RATING_FACTORS)
    ).term_table(spark)
