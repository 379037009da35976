import math
from collections import Counter

import numpy as np
import pytest

from ratesmith.operators.draws import (
    SampleSpec,
    HashSampler,
    assign_folds,
    sample_exactly,
)
from ratesmith.queries import splits, splits_sql
from ratesmith.sources.tables import read_table
from tests.support import assert_same_rows, connect

SCHEMA = "idpol bigint, exposure double, claimnb bigint"


@pytest.mark.parametrize("deviations", [6.0, 0.01])
def test_sampler_selects_lowest_hashes_even_if_initial_search_misses(spark, deviations):
    df = spark.range(5_000)
    sampler = HashSampler("id", "test")
    specs = [
        SampleSpec(seed, 0, 5_000, size)
        for seed in (1, 2)
        for size in (1, 1_000, 5_000)
    ]
    results = sampler.run(df, specs, measures=["id"], deviations=deviations)
    for spec in specs:
        expected_rows = sorted(df.select(sampler.ticket(spec.seed), "id").collect())[
            : spec.size
        ]
        assert results[spec] == (
            expected_rows[-1][0],
            {"id": sum(row.id for row in expected_rows)},
        )


def test_sample_exactly_returns_requested_size_up_to_row_count(spark):
    assert [
        sample_exactly(spark.range(50), size, "id").count() for size in (0, 7, 99)
    ] == [0, 7, 50]


@pytest.mark.parametrize(
    "rows, sizes", [(0, []), (3, [1, 1, 1]), (1_003, [201, 201, 201, 200, 200])]
)
def test_fold_sizes_differ_by_at_most_one(spark, rows, sizes):
    fold_counts = Counter(
        row.fold for row in assign_folds(spark.range(rows), key="id").collect()
    )
    assert fold_counts == dict(enumerate(sizes))


def test_folds_are_independent_of_key_order_and_row_order(spark, medium_dir):
    folds = splits.kfold_assignment(spark, medium_dir).toPandas().sort_values("idpol")
    assert folds.fold.value_counts().tolist() == [len(folds) // 5] * 5
    assert abs(np.corrcoef(np.arange(len(folds)), folds.fold)[0, 1]) < 0.03
    assert (folds.fold.diff() == 0).mean() == pytest.approx(0.2, abs=0.015)
    shuffled_df = (
        read_table(spark, medium_dir, "policies").select("idpol").repartition(7)
    )
    assert_same_rows(assign_folds(shuffled_df).collect(), folds.itertuples(index=False))


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_matched_split_preserves_rows_and_samples_strata_proportionally(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    labelled_rows = splits.matched_split(spark, folder).collect()
    conn = connect(folder)
    periods = conn.sql(
        "SELECT idpol, period_start, claimnb, exposure FROM policy_periods"
    ).fetchall()
    assert_same_rows([row[:4] for row in labelled_rows], periods)

    assignments = {(row.idpol, row.set_name) for row in labelled_rows}
    assert len(assignments) == len(dict(assignments))
    strata = {
        idpol: stratum
        for idpol, _, stratum, _ in conn.sql(splits_sql.FREQUENCY_STRATA).fetchall()
    }
    test_counts = Counter(strata[key] for key, name in assignments if name == "test")
    test_size = math.ceil(len(strata) / 5)
    assert test_counts.total() == test_size
    assert all(
        abs(test_counts[s] - size * test_size / len(strata)) < 1
        for s, size in Counter(strata.values()).items()
    )
