"""Tests that a keyed table writes one file per bucket per batch and preserves its stored bucketing scheme."""

from collections import Counter

from pyspark.sql.functions import lit, pmod, xxhash64

from ratesmith.operators.mart import claim_totals
from ratesmith.sources.storage import write_manifest
from ratesmith.streaming.claims import claim_totals_job
from ratesmith.streaming.job import read_stream
from ratesmith.streaming.keyed_table import SHUFFLE_HASH, KeyedTable
from tests.support import write_rows


def test_claim_totals_batch_writes_one_file_per_bucket(spark, tmp_path):
    write_rows(
        tmp_path / "claims.parquet",
        "claims",
        [(key % 500, float(key)) for key in range(1500)],
    )
    claim_totals_job(
        read_stream(spark, tmp_path, "claims"), str(tmp_path / "out"), [100]
    ).catch_up()
    file_counts = Counter(
        file.parent.name for file in tmp_path.glob("out/table/*/changes/*/*.parquet")
    )
    assert file_counts == {
        f"key_bucket={bucket}": 1
        for bucket in range(int(spark.conf.get("spark.sql.shuffle.partitions")))
    }


def test_claim_totals_keep_null_keys_duplicates_and_missing_amounts(spark, tmp_path):
    rows = [
        (None, 5.0),
        (None, 500.0),
        (1, 7.0),
        (1, 7.0),
        (2, None),
        (3, float("nan")),
        (-4, -1.0),
    ]
    write_rows(tmp_path / "claims" / "0.parquet", "claims", rows)
    write_rows(tmp_path / "claims" / "1.parquet", "claims", [])
    stream_df = read_stream(spark, tmp_path, "claims", files_per_batch=1)
    actual_df = claim_totals_job(stream_df, str(tmp_path / "out"), [100]).catch_up()
    expected_df = claim_totals(spark.read.parquet(str(tmp_path / "claims")), [100])
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_manifest_without_hash_function_falls_back_to_xxhash64(spark, tmp_path):
    df = spark.range(200).selectExpr("id AS key", "0 AS value")
    first_version = "version-000000000000"
    bucketed_df = df.withColumn("key_bucket", pmod(xxhash64("key"), lit(4)))
    bucketed_df.write.partitionBy("key_bucket").parquet(
        str(tmp_path / first_version / "changes")
    )
    layout = {
        f"key_bucket={bucket}": [f"{first_version}/changes"] for bucket in range(4)
    }
    write_manifest(spark, tmp_path / first_version, {"buckets": 4, "layout": layout})

    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        df.schema,
        max_changes=0,
        hash_function=SHUFFLE_HASH,
    )
    table.upsert(df.filter("key < 50").selectExpr("key", "1 AS value"), 1)
    assert sorted(table.read().collect()) == [
        (key, int(key < 50)) for key in range(200)
    ]
    assert (7, 1) in table.read(df.filter("key = 7")).collect()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
