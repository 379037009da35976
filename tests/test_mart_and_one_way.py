"""Mart tests against hand-calculated values for a five-policy portfolio."""

import pytest
from ratesmith.operators.mart import build_mart, cap_claims, select_capped_losses
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def claims(spark):
    rows = [
        (2, 4000.0),
        (2, 30000.0),
        (3, 1500000.0),
        (4, 500.0),
        (99, 700.0),
        (1, None),
        (1, float("nan")),
    ]
    return spark.createDataFrame(rows, "IDpol bigint, ClaimAmount double")


@pytest.fixture(scope="module")
def mart(spark, claims):
    rows = [
        (1, 0, 1.0, "A"),
        (2, 2, 0.5, "A"),
        (3, 1, 0.25, "B"),
        (4, 1, 0.0, "B"),
        (5, 1, 1.0, "C"),
    ]
    policies = spark.createDataFrame(
        rows, "IDpol bigint, ClaimNb bigint, Exposure double, Area string"
    )
    return build_mart(policies, claims, [10_000, 1_000_000]).cache()


def test_claims_are_capped_before_aggregation(mart):
    columns = (
        "claimamount",
        "claimamount_capped_10k",
        "frequency",
        "severity_uncapped",
        "pure_premium_capped_1mil",
    )
    expected = [
        (1, 0, 0, 0, 0, 0),
        (2, 34000, 14000, 4, 17000, 68000),
        (3, 1500000, 10000, 4, 1500000, 4000000),
        (4, 500, 500, 0, 500, 0),
        (5, 0, 0, 1, 0, 0),
    ]
    assert_same_rows(mart.select("idpol", *columns).collect(), expected)


def test_cap_claims_returns_null_for_missing_amounts(claims):
    assert [
        row[2] for row in cap_claims(claims, [10]).filter("idpol = 1").collect()
    ] == [None, None]


def test_select_capped_losses_rejects_unavailable_cap(mart):
    with pytest.raises(ValueError, match="available: 10K, 1MIL, uncapped"):
        select_capped_losses(mart, ["25 k"])
