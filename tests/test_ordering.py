import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, xxhash64

from ratesmith.operators.ordering import (
    Ordering,
    RangeBoundaries,
    top_ranked,
    with_position,
    with_range_indices,
)
from ratesmith.operators.quantiles import (
    OrderStatistics,
    Run,
    learn_bins,
    order_statistics,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tied_rows(spark):
    choice = random.Random(1).choice
    scores = [
        float("-inf"),
        -0.0,
        0.0,
        1.0,
        1.0,
        1.0,
        2.5,
        float("inf"),
        float("nan"),
        None,
    ]
    rows = [
        (key, choice("aaab"), choice(scores), choice([0.0, 0.25, 1.0, 40.0]))
        for key in range(400)
    ]
    return spark.createDataFrame(
        rows, "key bigint, part string, score double, weight double"
    ).cache()


@pytest.mark.parametrize("by", [[], ["part"]])
def test_running_totals_match_global_window(tied_rows, many_buckets, by):
    window = Window.partitionBy(*by)
    expected_df = tied_rows.select(
        "key",
        F.sum("weight").over(window.orderBy("score", "key")),
        F.sum("weight").over(window),
    )
    actual_df = Ordering(tied_rows, ["score", "key"], by).running_totals("weight")
    assert_same_rows(
        actual_df.select("key", "cum_weight", "total_weight").collect(),
        expected_df.collect(),
    )


def test_constant_score_does_not_skew_buckets(spark):
    ordering = Ordering(
        spark.range(200_000).withColumn("score", lit(1.0)), ["score", "id"]
    )
    bucket_sizes = [
        row["count"]
        for row in ordering.rows.groupBy(*ordering.span_key).count().collect()
    ]
    assert sum(bucket_sizes) == 200_000 and max(bucket_sizes) < 2_000


def test_with_position_handles_empty_input(spark, many_buckets):
    assert with_position(spark.range(0), ["id"]).collect() == []


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 1000])
def test_range_index_matches_binary_search(spark, count):
    boundaries = [3 * (i // 2) for i in range(count)]
    ranges = RangeBoundaries(["id"], [(boundary,) for boundary in boundaries])
    rows = (
        with_range_indices(spark.range(-2, 1600), {"place": ranges})
        .where("place >= 0")
        .collect()
    )
    assert [row.place for row in rows] == np.searchsorted(
        boundaries, [row.id for row in rows]
    ).tolist()


def test_top_ranked_breaks_ties_and_handles_fewer_rows_than_limit(spark):
    df = spark.createDataFrame([(3, 1.0), (2, 5.0), (1, 5.0)], "key int, value double")
    assert [
        tuple(row) for row in top_ranked(df, [-col("value"), "key"], 9).collect()
    ] == [
        (1, 1, 5.0),
        (2, 2, 5.0),
        (3, 3, 1.0),
    ]


def test_quantiles_of_continuous_column_are_exact(spark):
    df = spark.range(120_001).select(exp(xxhash64("id") / 2.0**61).alias("x"))
    statistics = order_statistics(df, ["x"], steps=[7])["x"]
    expected = np.quantile(df.toArrow()["x"].to_numpy(), np.arange(8) / 7)
    assert [
        statistics.quantile(Fraction(step, 7)) for step in range(8)
    ] == pytest.approx(expected, rel=1e-12)
    assert len(statistics.runs) <= 3 * 8


def test_bins_merge_duplicate_edges_and_handle_constants_and_nulls(spark):
    df = spark.createDataFrame(
        [(x, 5, None) for x in (1, 1, 1, 2, 3, 10)], "x int, constant int, absent int"
    )
    bins = learn_bins(df, ["x", "constant", "absent"])
    assert (bins["x"].edges, bins["x"].counts) == ((1.0, 1.5, 2.75, 10.0), (3, 1, 2))
    assert bins["x"].labels() == ["(0.999, 1.5]", "(1.5, 2.75]", "(2.75, 10.0]"]
    assert (bins["constant"].edges, bins["constant"].counts) == ((5.0, 5.0), (6,))
    assert bins["absent"].counts == ()


@given(
    st.lists(st.integers(0, 12), min_size=2).filter(lambda xs: len(set(xs)) > 1),
    st.sampled_from([2, 4, 8]),
)
def test_bins_match_pandas_qcut(values, num_bins):
    distinct, counts = np.unique(values, return_counts=True)
    runs = tuple(map(Run, distinct.astype(float).tolist(), counts.cumsum().tolist()))
    bins = OrderStatistics(len(values), len(distinct), runs).bins(num_bins)
    binned, edges = pd.qcut(values, num_bins, duplicates="drop", retbins=True)
    assert list(bins.edges) == edges.tolist()
    assert list(bins.counts) == binned.value_counts().tolist()
