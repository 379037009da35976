import math

import pytest

from ratesmith.operators.features import category_levels, scoring_frame, training_frame
from ratesmith.queries import features
from ratesmith.schema import Factors
from tests.support import assert_same_rows, get_physical_plan

FACTORS = Factors(text=("area",), numeric=("age",))


@pytest.fixture(scope="module")
def risks(spark):
    rows = [(1, "B", "7"), (2, "Z", "x"), (3, None, "inf"), (3, None, "inf")]
    return spark.createDataFrame(rows, "id int, area string, age string")


@pytest.mark.parametrize("max_inline_levels", [100, 1])
@pytest.mark.parametrize(
    "trained_on, fallback", [(["A", "B", None], "__MISSING__"), (["A", "B"], None)]
)
def test_unknown_levels_use_fallback_with_small_and_large_vocabularies(
    spark, risks, trained_on, fallback, max_inline_levels
):
    vocabulary = category_levels(
        spark.createDataFrame([(level,) for level in trained_on], "area string"),
        ["area"],
    )
    cleaned_df = scoring_frame(risks, vocabulary, FACTORS, max_inline_levels)
    assert_same_rows(
        cleaned_df.collect(),
        [(1, "B", 7), (2, fallback, 0), (3, fallback, 0), (3, fallback, 0)],
    )


def test_joins_only_high_cardinality_factor_without_shuffling_hot_key(spark):
    risks_df = spark.range(150_000).selectExpr(
        "string(id % 3) AS area", "string(least(id, 9000)) AS postcode"
    )
    vocabulary = category_levels(
        risks_df.filter("postcode <> '7'"), ["area", "postcode"]
    )
    cleaned_df = scoring_frame(risks_df, vocabulary, Factors(text=("area", "postcode")))
    assert cleaned_df.selectExpr(
        "count(*)", "count(area)", "count(postcode)"
    ).first() == (150_000, 150_000, 149_999)
    plan = get_physical_plan(cleaned_df)
    assert plan.count("Join") == 2 and "Union" in plan and "= 9000" in plan


def test_preserves_levels_without_vocabulary(risks):
    assert [row.area for row in scoring_frame(risks, None, FACTORS).collect()] == [
        "B",
        "Z",
        *["__MISSING__"] * 2,
    ]


def test_missing_labels_and_weights_default_to_zero_with_finite_base_score(spark):
    df = spark.createDataFrame(
        [(1, None, math.inf, math.nan, None)],
        "idpol int, area string, age double, y double, exposure double",
    )
    assert_same_rows(
        training_frame(df, FACTORS).collect(),
        [(1, "__MISSING__", 0, 0, 0, math.log(1e-12))],
    )


def test_design_matrix_stores_term_names_in_metadata(spark, small_dir):
    matrix_df = features.design_matrix(spark, small_dir)
    terms = matrix_df.schema["features"].metadata["terms"]
    assert terms == [
        row.term for row in features.design_terms(spark, small_dir).collect()
    ]
    assert len(terms) == len(matrix_df.first().features)
