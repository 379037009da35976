"""Check, on small tables, the physical plan properties that the queries need in order to scale."""

import re

import pytest

from ratesmith.queries import features, mart, one_way, regressions, splits, tariffs
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        features.training_frame,
        one_way.one_way_sweep,
        regressions.flat_premium,
        regressions.ols_influence,
        regressions.residual_qq,
        tariffs.double_lift_table,
        tariffs.gini_matrix,
        tariffs.lorenz_curve,
        tariffs.weighted_deciles,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_single_partition_sort_cross_join_or_python_udf(
    spark, small_dir, many_buckets, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search(
        r"Sort .*\n.*Exchange SinglePartition|Cartesian|NestedLoop|Python|MapInArrow",
        plan,
    )


@pytest.mark.parametrize(
    "query",
    [
        splits.stratified_split,
        splits.kfold_assignment,
        mart.cap_claims,
        features.scoring_frame,
    ],
)
def test_labelling_and_cleaning_do_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, small_dir))
