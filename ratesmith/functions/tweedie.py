"""The Tweedie (compound Poisson-gamma) loss and density, for variance powers between 1 and 2."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import exp, log, pandas_udf


def check_power(power: float) -> None:
    if not 1 < power < 2:
        raise ValueError(
            f"the Tweedie variance power must lie strictly between 1 and 2, not {power!r}"
        )


def tweedie_loss(y: Column, mean: Column, power: float) -> Column:
    """Return the part of the negative log-likelihood that depends on the predicted ``mean``."""
    check_power(power)
    # Use exp and log: the log is reused across variance powers, and exp costs a quarter as much as pow.
    return exp(log(mean) * (1 - power)) * (y / (power - 1) + mean / (2 - power))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(x, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse_indices]


def density_series(
    y: np.ndarray, power: float, dispersion: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the density's series over claim counts, outward from its largest term (Dunn and Smyth, 2005).

    For each positive ``y``, return the log normaliser and the conditional mean and variance of the claim count.
    """
    shape = (2 - power) / (power - 1)
    log_z = (
        shape * np.log(y / (power - 1))
        - math.log(2 - power)
        - (1 + shape) * math.log(dispersion)
    )

    def log_term(count: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return count * log_z[rows] - _log_gamma(count + 1) - _log_gamma(count * shape)

    peak = np.maximum(1.0, np.rint(y ** (2 - power) / (dispersion * (2 - power))))
    # A wide peak is smooth and bell-shaped, so a few terms per standard deviation give full precision.
    stride = np.maximum(1.0, np.floor(np.sqrt(peak * (power - 1)) / 8))
    log_peak = log_term(peak, np.arange(len(y)))
    total = np.ones(len(y))
    offset_sum, square_sum = np.zeros((2, len(y)))
    for direction in (1, -1):
        rows, count = np.arange(len(y)), peak
        while len(rows):
            count = count + direction * stride[rows]
            rows, count = rows[count >= 1], count[count >= 1]
            weight = np.exp(log_term(count, rows) - log_peak[rows])
            total[rows] += weight
            offset_sum[rows] += weight * (count - peak[rows])
            square_sum[rows] += weight * (count - peak[rows]) ** 2
            rows, count = rows[weight > 1e-17], count[weight > 1e-17]
    return (
        log_peak + np.log(total * stride / y),
        peak + offset_sum / total,
        square_sum / total - (offset_sum / total) ** 2,
    )


def tweedie_log_normaliser(y: Column, power: float, dispersion: float) -> Column:
    """Return the log-density term added to ``-tweedie_loss / dispersion`` for positive ``y``. None is needed at 0."""
    check_power(power)

    @pandas_udf("double")
    def log_series(values: pd.Series) -> pd.Series:
        return pd.Series(density_series(values.to_numpy(), power, dispersion)[0])

    return log_series(y)
