import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ratesmith.llm import queries
from ratesmith.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    repeat_documents,
    compute_water_filling_level,
)
from tests.llm.support import (
    make_documents,
    read_rows,
    uses_python_udf,
    with_clashing_columns,
)

SCHEMA = "doc_id long, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"


def targets_by_bisection(sizes, weights, max_epochs=3):
    low, high = 0.0, float(sum(sizes.values()))
    for _ in range(200):
        level = (low + high) / 2
        allocated = sum(
            min(level * weights[source], max_epochs * size)
            for source, size in sizes.items()
        )
        low, high = (level, high) if allocated < sum(sizes.values()) else (low, level)
    return {
        source: min(low * weights[source], max_epochs * size)
        for source, size in sizes.items()
    }


def test_corpus_mix_matches_targets_within_tolerance(spark, medium_dir):
    mix_df = queries.source_mix(spark, medium_dir)
    corpus = read_rows(medium_dir, "documents")
    rows = mix_df.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    assert {row.doc_id: row["size"] for row in rows} == {
        row["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
        for row in corpus
    }
    for row in rows:
        sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row.taken
    targets = targets_by_bisection(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    assert all(
        row.repeats - int(row.target / row.source_size) in (0, 1) for row in rows
    )
    assert not uses_python_udf(mix_df)


def test_capping_one_source_can_push_another_over_its_cap(spark):
    sources_df = make_documents(
        spark, [(10, 1.0), (130, 1.0), (860, 1.0)], "source_size long, weight double"
    )
    assert compute_water_filling_level(sources_df, 1.0, 3) == 1000 - 30 - 390
    assert compute_water_filling_level(sources_df, 5.0, 3) >= 3 * 860


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, "é", "c"),
        (3, "Z", None),
        (4, "Z", ""),
    ]
    rows.append((5, "a", "w " * 200_000))
    df = with_clashing_columns(make_documents(spark, rows, SCHEMA))
    weights_df = assign_cyclic_weights(df, (1, 2, 3))
    assert dict(weights_df.collect()) == {"Z": 1, "a": 2, "é": 3, None: 1}
    mix_df = plan_mix(df, weights_df)
    assert Counter(
        (row.doc_id, row["size"], row.target, row.repeats, row.key)
        for row in mix_df.collect()
    ) == {
        (1, 2, 12, 3, "kept"): 2,
        (None, 1, 3, 3, "kept"): 1,
        (3, 0, 0, 0, "kept"): 1,
        (4, 0, 0, 0, "kept"): 1,
        (5, 200_000, 199_990, 1, "kept"): 1,
    }
    assert Counter(
        row.epoch for row in repeat_documents(mix_df).select("epoch").collect()
    ) == {1: 4, 2: 3, 3: 3}


def test_skewed_source_sampling_is_independent_of_partitioning(spark, many_buckets):
    df = spark.range(6000).selectExpr(
        "id AS doc_id", "string(least(id % 6, 2)) AS source", "id % 50 AS words"
    )
    weights_df = make_documents(
        spark, [("2", 1.0), ("1", 0.25), ("1", 0.25), ("0", None)], WEIGHT_SCHEMA
    )
    first_mix, second_mix = (
        sorted(plan_mix(df.repartition(n), weights_df, size=col("words")).collect())
        for n in (1, 7)
    )
    assert first_mix == second_mix
    sampled_sizes = [
        sum(row.taken for row in first_mix if row.source == source) for source in "012"
    ]
    assert sampled_sizes == pytest.approx([0, 49_000, 98_000], abs=5)


def test_empty_input_returns_no_rows(spark):
    df = make_documents(spark, [], SCHEMA)
    assert plan_mix(df, assign_cyclic_weights(df, (1, 2))).collect() == []
