"""Tail probabilities and quantiles for model reports. Only the normal quantile is applied per row."""

import math
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Numerator and denominator coefficients, constant term first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    "3.387132872796366608 133.14166789178437745 1971.5909503065514427 13731.693765509461125 "
    "45921.953931549871457 67265.770927008700853 33430.575583588128105 2509.0809287301226727",
    "1.0 42.313330701600911252 687.1870074920579083 5394.1960214247511077 "
    "21213.794301586595867 39307.89580009271061 28729.085735721942674 5226.495278852854561",
)
_NEAR_TAIL_COEFFICIENTS = (
    "1.42343711074968357734 4.6303378461565452959 5.7694972214606914055 3.64784832476320460504 "
    "1.27045825245236838258 0.24178072517745061177 0.0227238449892691845833 7.7454501427834140764e-4",
    "1.0 2.05319162663775882187 1.6763848301838038494 0.68976733498510000455 "
    "0.14810397642748007459 0.0151986665636164571966 5.475938084995344946e-4 1.05075007164441684324e-9",
)
_FAR_TAIL_COEFFICIENTS = (
    "6.6579046435011037772 5.4637849111641143699 1.7848265399172913358 0.29656057182850489123 "
    "0.026532189526576123093 0.0012426609473880784386 2.71155556874348757815e-5 2.01033439929228813265e-7",
    "1.0 0.59983220655588793769 0.13692988092273580531 0.0148753612908506148525 "
    "7.868691311456132591e-4 1.8463183175100546818e-5 1.4215117583164458887e-7 2.04426310338993978564e-15",
)

# Above this, the t and F distributions have converged to their limits and log-gamma differences lose precision.
_MAX_DEGREES_OF_FREEDOM = 1e9


def _rational_function_sql(coefficients: tuple[str, str], x: str) -> str:
    def polynomial_sql(terms: str) -> str:
        return reduce(
            lambda acc, term: f"({term} + {x} * {acc})",
            [f"{t}D" for t in reversed(terms.split())],
        )

    return " / ".join(map(polynomial_sql, coefficients))


def with_normal_quantile(
    df: DataFrame, output_column: str, probability: Column
) -> DataFrame:
    """Add the standard normal quantile of a probability strictly between 0 and 1."""
    temp_columns = {
        "_centred": "_p - 0.5D",
        "_depth": "sqrt(-ln(least(_p, 1D - _p)))",
        "_x": "if(abs(_centred) <= 0.425D, 0.180625D - _centred * _centred, _depth - if(_depth <= 5D, 1.6D, 5D))",
    }
    quantile_sql = (
        f"CASE WHEN abs(_centred) <= 0.425D THEN _centred * {_rational_function_sql(_CENTRAL_COEFFICIENTS, '_x')}"
        f" WHEN _depth <= 5D THEN signum(_centred) * {_rational_function_sql(_NEAR_TAIL_COEFFICIENTS, '_x')}"
        f" ELSE signum(_centred) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, '_x')} END"
    )
    df = df.withColumn("_p", probability)
    for name, expression in temp_columns.items():
        df = df.withColumn(name, expr(expression))
    return df.withColumn(output_column, expr(quantile_sql)).drop("_p", *temp_columns)


def normal_p_value(z: float) -> float:
    """Return the two-sided p-value for a z-statistic."""
    return math.erfc(abs(z) / math.sqrt(2))


def normal_critical_value(confidence: float) -> float:
    return NormalDist().inv_cdf((1 + confidence) / 2)


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series for lgamma(large + small) - lgamma(large) to avoid catastrophic cancellation.
    leading_terms = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(large + small) - 1
    )
    return math.lgamma(small) - leading_terms - (1 / (large + small) - 1 / large) / 12


def _incomplete_beta(a: float, b: float, odds: float) -> float:
    """Evaluate the regularised incomplete beta function at ``x = odds / (1 + odds)`` using its continued fraction."""
    if odds > (a + 1) / (b + 1) * (1 + 1e-12):
        return 1 - _incomplete_beta(b, a, 1 / odds)
    x = odds / (1 + odds)
    tail = 1.0
    for m in range(200 + 2 * math.isqrt(int(min(a, b))), 0, -1):
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        tail = 1 + even_term / (1 + odd_term / tail)
    prefactor = (
        math.exp(-a * math.log1p(1 / odds) - b * math.log1p(odds) - _log_beta(a, b)) / a
    )
    return prefactor / (1 - (a + b) * x / (a + 1) / tail)


def f_p_value(f: float, df_model: float, df_resid: float) -> float:
    """Return the upper-tail probability of the F distribution, or NaN if it is undefined."""
    if math.isnan(f) or df_model <= 0 or df_resid <= 0:
        return math.nan
    if f < 1e-200 or math.isinf(f):
        return float(f < 1)
    df_resid = min(df_resid, _MAX_DEGREES_OF_FREEDOM)
    return _incomplete_beta(df_resid / 2, df_model / 2, df_resid / (df_model * f))


def student_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value for a t-statistic."""
    return f_p_value(t * t, 1, dof)


def student_critical_value(confidence: float, dof: float) -> float:
    """Return the critical t-value: the half-width of a two-sided confidence interval, in standard errors."""
    if dof <= 0:
        return math.nan
    low, high = 0.0, 1.0
    while student_p_value(high, dof) > 1 - confidence:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if student_p_value(middle, dof) > 1 - confidence
            else (low, middle)
        )
    return high
