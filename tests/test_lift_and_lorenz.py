import numpy as np
import pytest
from ratesmith.queries import tariffs, tariffs_sql
from ratesmith.sources.tables import create_small_table
from tests.support import connect


@pytest.fixture(scope="module")
def four_risks(spark):
    columns = {
        "y": [0, 0, 10, 30],
        "rising": [1, 2, 3, 4],
        "falling": [4, 3, 2, 1],
        "tied": [2, 2, 2, 2],
        "current": [1, 1, 2, 4],
        "steep": [1, 2, 6, 16],
        "zero": [0, 0, 0, 0],
        "absent": [None] * 4,
    }
    schema = "idpol bigint, " + ", ".join(f"{name} double" for name in columns)
    return create_small_table(spark, zip(range(1, 5), *columns.values()), schema)


def test_lorenz_sample_is_uniform_ten_percent_of_full_curve(
    spark, medium_dir, many_buckets
):
    sample = tariffs.lorenz_sample(spark, medium_dir).toPandas().sort_values("position")
    curve = (
        connect(medium_dir)
        .sql(tariffs_sql.LORENZ_CURVE)
        .df()
        .set_index("position")
        .sort_index()
    )
    assert (
        sample.sample_no.tolist() == list(range(1, len(curve) // 10 + 1))
        and sample.position.is_unique
    )
    assert sample.position.mean() == pytest.approx(len(curve) / 2, rel=0.06)
    share_columns = ["p_dist", "l_dist"]
    np.testing.assert_allclose(
        sample[share_columns], curve.loc[sample.position, share_columns], atol=1e-12
    )
    np.testing.assert_allclose(
        sample.gini, 1 - 2 * np.trapezoid(curve.l_dist, curve.p_dist), atol=1e-12
    )
