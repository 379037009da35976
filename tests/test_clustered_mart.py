"""Check that late claims are shuffled to match the stored mart's buckets without shuffling the mart itself."""

import os
import re
from collections import Counter

import pytest

from ratesmith.operators.mart import build_mart
from ratesmith.sources import bucketed
from ratesmith.streaming import claims
from ratesmith.streaming.job import read_stream
from ratesmith.streaming.keyed_table import KeyedTable
from tests.support import get_physical_plan, write_rows


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def build_test_mart(spark, policy_ids):
    policies_df = spark.createDataFrame(
        [(policy_id, 1, 0.5) for policy_id in policy_ids],
        "idpol bigint, claimnb bigint, exposure double",
    )
    return build_mart(
        policies_df,
        spark.createDataFrame([(1, 10.0)], "idpol bigint, claimamount double"),
        [100],
    )


def create_late_claims_stream(spark, data_dir, *batches):
    for batch_id, batch in enumerate(batches):
        write_rows(
            data_dir / "late_claims" / f"{batch_id}.parquet",
            "late_claims",
            [(*row, 0) for row in batch],
        )
    return read_stream(spark, data_dir, "late_claims", files_per_batch=1)


def test_merge_and_final_read_do_not_shuffle_stored_mart(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    plans, add_claims = [], claims.add_claims

    def add_claims_and_capture_plan(mart_df, batch_df):
        updated_df = add_claims(mart_df, batch_df)
        plans.append(get_physical_plan(updated_df))
        return updated_df

    monkeypatch.setattr(claims, "add_claims", add_claims_and_capture_plan)
    stream = create_late_claims_stream(
        spark,
        tmp_path,
        [(key, key, 5.0) for key in range(50)],
        [(50 + key, key, 5.0) for key in range(50)],
    )
    stored_df = claims.late_claims_job(
        build_test_mart(spark, range(200)), stream, str(tmp_path / "out")
    ).catch_up()
    assert stored_df.selectExpr(
        "count(*)", "sum(claimnb)", "sum(claimamount)"
    ).first() == (200, 300, 510.0)
    assert len(plans) == 2 and "LeftSemi" in plans[1]
    for plan in (*plans, get_physical_plan(stored_df)):
        assert re.search(
            r"Sort .*\n(.*Filter .*\n)?.*FileScan .*exposure.*Bucketed: true", plan
        )


def test_writes_mart_without_shuffle_after_join(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    mart_df = build_test_mart(spark, range(200))
    plans = []
    get_writer = type(mart_df).write.fget
    monkeypatch.setattr(
        type(mart_df),
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or get_writer(df)),
    )
    KeyedTable(
        spark, str(tmp_path), ["idpol"], mart_df.schema, is_clustered=True
    ).upsert(mart_df, 0)
    (plan,) = plans
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]
    bucket_tasks = [
        (file.parent.name, int(file.name.split("-")[1]))
        for file in tmp_path.glob("*/changes/*/*.parquet")
    ]
    assert bucket_tasks and all(
        bucket == f"key_bucket={task_id}" for bucket, task_id in bucket_tasks
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_clustered_merge_matches_unclustered_for_nulls_duplicates_and_invalid_claims(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    mart_df = build_test_mart(spark, [None, 1, 2, 2, 3, 4])
    late_claims = [
        (1, 1, None),
        (2, 2, 500.0),
        (2, 2, 500.0),
        (3, None, 7.0),
        (4, 99, 7.0),
        (5, 3, float("nan")),
    ]
    stream = create_late_claims_stream(
        spark, tmp_path, late_claims, [], [(6, 1, 1.0), (1, 1, None)]
    )
    clustered_df = claims.late_claims_job(
        mart_df, stream, str(tmp_path / "clustered")
    ).catch_up()
    monkeypatch.setattr(
        claims, "KeyedTable", lambda *args, is_clustered: KeyedTable(*args)
    )
    unclustered_df = claims.late_claims_job(
        mart_df, stream, str(tmp_path / "plain")
    ).catch_up()
    assert Counter(clustered_df.collect()) == Counter(unclustered_df.collect())
    unmatched_df = spark.read.parquet(
        str(tmp_path / "clustered" / claims.UNMATCHED_CLAIMS)
    )
    assert sorted(row.claim_id for row in unmatched_df.collect()) == [3, 4]


def test_clustered_table_compacts_at_relative_path_and_leaves_no_catalog_entry(
    spark, tmp_path, no_broadcasts
):
    df = spark.range(100).selectExpr("0 AS value", "id AS key")
    table_dir = os.path.relpath(tmp_path / "it's 100% é")
    table = KeyedTable(
        spark,
        table_dir,
        ["key"],
        df.schema,
        max_changes=1,
        buckets=4,
        is_clustered=True,
    )
    table.upsert(df.limit(0), 0)
    assert table.read().collect() == []
    table.upsert(df, 1)
    for version, condition in [(2, "key < 30"), (3, "key = 5")]:
        table.upsert(
            df.filter(condition).selectExpr(f"{version} AS value", "int(key) AS key"),
            version,
        )
    assert len(list(tmp_path.glob("*/*/merged/key_bucket=*"))) == 1
    assert Counter(table.read().collect()) == Counter(
        (3 if key == 5 else 2 * (key < 30), key) for key in range(100)
    )
    assert not spark.catalog.listTables(pattern="ratesmith_*")


def test_missing_bucket_raises_error(spark, tmp_path):
    df = spark.range(10)
    bucketed.write_bucketed(df, str(tmp_path), "stored", ["id"], 2)
    with pytest.raises(FileNotFoundError):
        bucketed.read_bucketed(
            spark, str(tmp_path), ["stored", "absent"], df.schema, ["id"], 2
        )
