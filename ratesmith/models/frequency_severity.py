"""Frequency-severity pricing: separate models for claim frequency and cost per claim."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratesmith.functions.caps import MODELLING_CAP, Cap, severity_column
from ratesmith.models.tweedie_glm import TweedieFit, fit_tweedie_glm
from ratesmith.schema import CLAIM_COUNT, EXPOSURE, RATING_FACTORS, Factors
from ratesmith.session import run_concurrently

POISSON_POWER = 1.0
GAMMA_POWER = 2.0


@dataclass(frozen=True)
class FrequencySeverityFit:
    frequency: TweedieFit
    severity: TweedieFit

    def transform(self, df: DataFrame) -> DataFrame:
        """Add both predictions and their product. A prediction is null for a null factor or a level unseen in its fit."""
        frequency = self.frequency.model.prediction(df)
        severity = self.severity.model.prediction(df)
        predictions_df = df.withColumns(
            {"pred_frequency": frequency, "pred_severity": severity}
        )
        return predictions_df.withColumn(
            "pred_pure_premium", col("pred_frequency") * col("pred_severity")
        )


def fit_frequency_severity(
    mart_df: DataFrame, factors: Factors = RATING_FACTORS, cap: Cap = MODELLING_CAP
) -> FrequencySeverityFit:
    """Fit a Poisson GLM of claims per year and a gamma GLM of cost per claim, on policies with positive exposure.

    The severity model is weighted by claim count and includes policies whose claims have zero cost.
    """
    exposed_df = mart_df.filter(col(EXPOSURE) > 0)
    fits = run_concurrently(
        mart_df.sparkSession,
        lambda: fit_tweedie_glm(
            exposed_df, factors, "frequency", POISSON_POWER, weight=EXPOSURE
        ),
        lambda: fit_tweedie_glm(
            exposed_df, factors, severity_column(cap), GAMMA_POWER, weight=CLAIM_COUNT
        ),
    )
    return FrequencySeverityFit(*fits)
