"""Tests that value counts are exact and the number of distinct values per task is bounded."""

from collections import Counter

from pyspark.sql.functions import input_file_name

from ratesmith.operators import quantiles
from ratesmith.operators.quantiles import stored_value_counts


def test_aggregation_task_count_scales_with_cardinality(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_COUNTS_PER_TASK", 500, raising=False)
    edge_case_expr = "get(array(0D, -0D, NULL, double('nan'), double('inf'), 2.5D), int(id % 6)) AS odd"
    df = spark.range(6_000).selectExpr("id", edge_case_expr, "double(NULL) AS absent")
    with stored_value_counts(df, df.columns) as counts_df:
        rows = counts_df.select("*", input_file_name()).collect()
    expected = [
        *((0, value, 1) for value in range(6_000)),
        (1, 0.0, 2_000),
        (1, 2.5, 1_000),
        (1, float("inf"), 1_000),
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert max(Counter(row[3] for row in rows).values()) < 600
