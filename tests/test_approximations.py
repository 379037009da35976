"""Check that estimates stay within their error bounds and that results derived from them are computed exactly."""

import numpy as np
import pytest

from ratesmith.operators import sketches
from ratesmith.queries import mart, one_way, tariffs
from ratesmith.queries.shared_sql import losses
from tests.support import connect


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(values, estimate, quantile, rank_error=0.001):
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def load_rated_policies(data_dir, condition):
    return (
        connect(data_dir)
        .sql(f"FROM {losses()} JOIN premiums USING (idpol) WHERE {condition}")
        .df()
    )


def test_quantile_estimates(spark, folder):
    tables = {
        "claimamount": "claims",
        "exposure": "policy_periods",
        "density": "policy_periods",
    }
    rows = mart.approx_quantile_summary(spark, folder).collect()
    connection = connect(folder)
    assert len(rows) == 35
    for column, percent, non_null_count, estimate in rows:
        values = (
            connection.sql(f"SELECT {column} FROM {tables.get(column, 'premiums')}")
            .df()[column]
            .dropna()
        )
        assert non_null_count == len(values)
        assert_rank_within(values, estimate, percent / 100)


def test_distinct_count_estimates(spark, folder):
    rows = mart.approx_distinct_profile(spark, folder).collect()
    periods = connect(folder).sql("FROM policy_periods").df()
    assert [row.column_name for row in rows] == list(periods)
    for column, row_count, non_null_count, estimate in rows:
        assert (row_count, non_null_count) == (len(periods), periods[column].count())
        assert estimate == pytest.approx(periods[column].nunique(), rel=0.03)


def test_approximate_bins(spark, folder):
    periods = connect(folder).sql("FROM policy_periods").df()
    table = one_way.approx_one_way_bins(spark, folder).toPandas().sort_values("bin")
    assert table.factor.nunique() == 5
    for factor, bins in table.groupby("factor"):
        rows = periods.dropna(subset=factor)
        values, edges = rows[factor].to_numpy(float), bins.upper_edge.to_numpy()
        assert (
            bins.bin.tolist() == list(range(1, len(bins) + 1))
            and edges[-1] == values.max()
        )
        lower_ranks, upper_ranks = (
            np.sort(values).searchsorted(edges, side) for side in ("left", "right")
        )
        for quantile in np.arange(1, 12) / 12:
            assert (
                (lower_ranks <= (quantile + 0.001) * len(values) + 1)
                & (upper_ranks >= (quantile - 0.001) * len(values) - 1)
            ).any()
        groups = rows.groupby(edges.searchsorted(values))
        assert bins.period_rows.tolist() == groups.size().tolist()
        np.testing.assert_allclose(
            bins[["claimnb", "exposure"]],
            groups[["claimnb", "exposure"]].sum().astype(float),
            atol=1e-6,
        )


def test_approximate_lift(spark, folder):
    table = tariffs.approx_lift_table(spark, folder).toPandas().sort_values("decile")
    rows = load_rated_policies(folder, "exposure > 0 AND new_premium IS NOT NULL")
    weights = rows.exposure / rows.exposure.sum()
    assert table.upper_cut.max() == rows.new_premium.max()
    for decile in range(1, 10):
        cutoff = table.upper_cut[table.decile <= decile].max()
        assert (
            weights[rows.new_premium < cutoff].sum() - 0.001
            <= decile / 10
            <= weights[rows.new_premium <= cutoff].sum() + 1e-9
        )
    groups = rows.assign(actual=rows.y * rows.exposure).groupby(
        table.upper_cut.searchsorted(rows.new_premium)
    )
    np.testing.assert_allclose(table.exposure, groups.exposure.sum())
    np.testing.assert_allclose(
        table.actual_pp, groups.actual.sum() / groups.exposure.sum()
    )
    assert np.average(table.pred_lift, weights=table.exposure) == pytest.approx(1)


def test_approximate_lorenz_curve(spark, folder):
    curve = tariffs.approx_lorenz_gini(spark, folder).toPandas().sort_values("percent")
    rows = load_rated_policies(
        folder, "current_premium > 0 AND new_premium IS NOT NULL"
    )
    totals = rows.groupby(rows.new_premium / rows.current_premium)[
        ["current_premium", "y"]
    ].sum()
    premium_cdf, loss_cdf = (
        np.append(0, totals[column].cumsum() / totals[column].sum())
        for column in totals
    )
    low, high = (
        np.interp(curve.percent / 100 + shift, premium_cdf, loss_cdf)
        for shift in (-0.002, 0.002)
    )
    assert (
        curve.l_dist.between(low - 1e-12, high + 1e-12).all()
        and curve.l_dist.is_monotonic_increasing
    )
    assert (len(curve), curve.l_dist.iloc[0], curve.l_dist.iloc[-1]) == (101, 0, 1)
    assert set(curve.policy_count) == {len(rows)}
    np.testing.assert_allclose(
        curve.gini, 1 - 2 * np.trapezoid(loss_cdf, premium_cdf), atol=0.002
    )


def test_weighted_quantiles_stay_within_error_bound_after_tree_merge(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_FAN_IN", 3)
    monkeypatch.setattr(sketches, "_BUFFER_ROWS", 5_000)
    df = spark.range(0, 240_000, 1, 10).selectExpr(
        "double(hash(id)) AS x", "if(id = 77, 9e5, 1 + id % 13) AS w"
    )
    quantiles, (x, w) = np.linspace(0.05, 1, 20), (
        column.to_numpy() for column in df.toArrow().columns
    )
    for quantile, cutoff in zip(
        quantiles,
        sketches.approx_weighted_quantiles(df, "x", "w", quantiles, 0.01),
        strict=True,
    ):
        assert (
            w[x < cutoff].sum() / w.sum() - 0.01
            <= quantile
            <= w[x <= cutoff].sum() / w.sum() + 1e-12
        )
