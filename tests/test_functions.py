import math
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ratesmith.functions import distributions
from ratesmith.functions.caps import (
    STANDARD_CAPS,
    cap_label,
    loss_column,
    get_available_caps,
    resolve_cap,
)
from ratesmith.functions.columns import bin_index, level_code
from ratesmith.functions.parsing import finite_or_null, parse_decimal
from ratesmith.functions.tweedie import tweedie_log_normaliser, tweedie_loss
from tests.dense_models import tweedie_log_density


def evaluate(spark, column, values, data_type):
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], f"x {data_type}")
        .select(column)
        .collect()
    ]


def test_standard_cap_labels():
    labels = "1 10K 25K 50K 100K 200K 300K 400K 500K 600K 700K 800K 900K 1MIL 2MIL"
    assert " ".join(map(cap_label, STANDARD_CAPS)) == labels


@given(st.integers(1, 10**12))
def test_cap_round_trips_through_column_name(cap):
    assert get_available_caps(["idpol", "claimamount", loss_column(cap).upper()]) == [
        cap
    ]


@pytest.mark.parametrize(
    "request_",
    [1_000_000, 1e6, "1m", "1 MM", "1mn", "1MIL", "1mio", "1 million", "1000 k"],
)
def test_resolve_cap_accepts_alternative_formats(request_):
    assert resolve_cap(request_) == 1_000_000


@pytest.mark.parametrize("request_", [5_000, 1_500_000, "5K", "lots", "", math.nan, -1])
def test_unsupported_cap_error_lists_available_caps(request_):
    with pytest.raises(ValueError, match="10K, 25K.*2MIL, uncapped"):
        resolve_cap(request_)


def test_parse_decimal_is_strict(spark):
    valid = {"7": 7.0, " -1.5e2 ": -150.0, ".5": 0.5, "+5.": 5.0}
    invalid = [
        None,
        "",
        ".",
        "5d",
        "12,5",
        "NaN",
        "Infinity",
        "1e999",
        "４",
        "7\n",
        "0x10",
    ]
    column = parse_decimal(col("x"), allow_padding=True)
    assert evaluate(spark, column, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_finite_or_null_preserves_finite_values_exactly(spark):
    values = [0.0, -2.5, 5e-324, 1.7976931348623157e308]
    actual = evaluate(
        spark,
        finite_or_null(col("x")),
        [*values, math.inf, -math.inf, math.nan],
        "double",
    )
    assert actual == values + [None] * 3


def test_bin_index_assigns_boundary_values_to_lower_bin(spark):
    values = [0.0, 1.0, 1.5, 2.0, 9.0, None, math.nan]
    assert evaluate(spark, bin_index("x", [1, 2]), values, "double") == [
        0,
        0,
        1,
        1,
        2,
        None,
        None,
    ]


def test_level_code_requires_exact_match(spark):
    levels = ["", "a", 'it\'s \\ "odd"', "é", "\U0001f697"]
    values = [*levels, "A", "e\u0301", None]
    assert evaluate(spark, level_code("x", levels), values, "string") == [
        0,
        1,
        2,
        3,
        4,
        None,
        None,
        None,
    ]


def test_normal_quantiles_in_all_three_ranges(spark):
    probabilities = [1e-15, 1e-9, 0.01, 0.075, 0.3, 0.5, 0.9, 0.99, 1 - 1e-13]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    df = spark.createDataFrame([(p,) for p in probabilities], "share double")
    quantiles = [
        row.z
        for row in distributions.with_normal_quantile(df, "z", col("share")).collect()
    ]
    assert quantiles == pytest.approx(expected, abs=1e-13)


@given(st.floats(0, 50))
def test_student_p_value_matches_closed_forms(t):
    assert distributions.student_p_value(t, 1) == pytest.approx(
        1 - 2 * math.atan(t) / math.pi, rel=1e-10
    )
    assert distributions.student_p_value(t, 2) == pytest.approx(
        1 - t / math.sqrt(2 + t * t), rel=1e-10
    )


@pytest.mark.parametrize("df", [3, 50, 19_999, 20_002, 2e6, 1e8, 1e13])
@pytest.mark.parametrize("f", [0.01, 0.9, 1.9, 2.1, 25.0])
def test_f_p_value_matches_closed_form_at_any_sample_size(f, df):
    assert distributions.f_p_value(f, 2, df) == pytest.approx(
        math.exp(-df / 2 * math.log1p(2 * f / df)), rel=1e-6
    )


@pytest.mark.parametrize("df", [5, 2_000, 200_000, 2e7])
@pytest.mark.parametrize("t", [0.3, 1.7, 1.75, 3.0])
def test_student_p_value_matches_numerical_integration(t, df):
    def integrate_density(low, high):
        x = np.sinh(np.linspace(np.arcsinh(low), np.arcsinh(high), 400_001))
        return np.trapezoid(np.exp(-(df + 1) / 2 * np.log1p(x * x / df)), x)

    assert distributions.student_p_value(t, df) == pytest.approx(
        integrate_density(t, 1e3) / integrate_density(0, 1e3), rel=1e-7
    )


@pytest.mark.parametrize(
    "df, value", [(1, 12.706204736), (10, 2.228138852), (1e12, 1.959963985)]
)
def test_student_critical_values(df, value):
    assert distributions.student_critical_value(0.95, df) == pytest.approx(
        value, rel=1e-7
    )


@pytest.mark.parametrize("power, dispersion", [(1.85, 60.0), (1.5, 2.0), (1.1, 0.5)])
def test_tweedie_density_matches_compound_poisson_gamma(spark, power, dispersion):
    amounts = [0.01, 3.0, 250.0, 20_000.0]
    y = col("x")
    column = (
        tweedie_log_normaliser(y, power, dispersion)
        - tweedie_loss(y, lit(200.0), power) / dispersion
    )
    expected = [
        tweedie_log_density(amount, 200.0, dispersion, power) for amount in amounts
    ]
    assert evaluate(spark, column, amounts, "double") == pytest.approx(
        expected, rel=1e-9
    )
