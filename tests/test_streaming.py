"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from ratesmith.models.linear import LinearModel
from ratesmith.queries import streams_sql
from ratesmith.sources.tables import read_table, create_small_table
from ratesmith.streaming import claims, quotes
from ratesmith.streaming.job import read_stream
from ratesmith.streaming.keyed_table import KeyedTable
from tests.support import assert_matches_sql, connect


class Feed:
    """Streaming test source that splits a shuffled table into three files, one per micro-batch."""

    def __init__(self, spark, data_dir, name, base_dir):
        self._spark = spark
        self._name = name
        self._folder = base_dir / "in [x]"
        table = pq.read_table(Path(data_dir) / f"{name}.parquet")
        self._parts = [
            table.take(indices)
            for indices in np.array_split(
                np.random.default_rng(0).permutation(len(table)), 3
            )
        ]
        (self._folder / name).mkdir(parents=True)

    def deliver(self, num_files):
        for _ in range(num_files):
            pq.write_table(
                self._parts.pop(),
                self._folder / self._name / f"{len(self._parts)}.parquet",
            )
        return read_stream(self._spark, self._folder, self._name, files_per_batch=1)


def remove_last_checkpoint_commit(output_dir):
    """Simulate a failure between writing a batch and committing it, so that the batch is replayed on restart."""
    commits_dir = Path(output_dir) / "checkpoint" / "commits"
    last_commit = max(path.name for path in commits_dir.glob("[0-9]*"))
    (commits_dir / last_commit).unlink()
    (commits_dir / f".{last_commit}.crc").unlink(missing_ok=True)


def assert_stored_matches_sql(actual_df, data_dir, sql):
    assert_matches_sql(
        actual_df.select(*connect(data_dir).sql(sql).columns), data_dir, sql
    )


def test_restarted_pricing_job_reuses_saved_model(spark, awkward_dir, tmp_path):
    feed = Feed(spark, awkward_dir, "quotes", tmp_path)
    output_dir = str(tmp_path / "out")
    quotes.regression_pricing_job(
        feed.deliver(1), lambda: LinearModel(0.0, {}, {}, True), output_dir
    ).catch_up()
    scored_df = quotes.regression_pricing_job(
        feed.deliver(2), lambda: pytest.fail("fitted again"), output_dir
    ).catch_up()
    assert_stored_matches_sql(
        scored_df,
        awkward_dir,
        "SELECT DISTINCT quote_id, 1::DOUBLE AS prediction FROM quotes",
    )


def test_late_claims_within_horizon_are_not_dropped(spark, awkward_dir, tmp_path):
    stream_df = Feed(spark, awkward_dir, "late_claims", tmp_path).deliver(3)
    actual_df = claims.capped_claims_job(
        stream_df, str(tmp_path / "out"), horizon="500 days"
    ).catch_up()
    assert_stored_matches_sql(actual_df, awkward_dir, streams_sql.CAPPED_LATE_CLAIMS)


def test_keyed_table_writes_and_compacts_changes(spark, tmp_path):
    schema = StructType.fromDDL("value string, key int")
    table = KeyedTable(spark, str(tmp_path), ["key"], schema, max_changes=2, buckets=1)
    expected = {}
    assert table.read().collect() == []
    for version, keys in enumerate([[1, 2, 3], [2], [2, 4], [1], []]):
        expected |= dict.fromkeys(keys, f"v{version}")
        table.upsert(
            create_small_table(spark, [(f"v{version}", key) for key in keys], schema),
            version,
        )
        assert sorted(table.read().select("key", "value").collect()) == sorted(
            expected.items()
        )
    directories = sorted(tmp_path.glob("*/*/"))
    row_counts = [
        (path.name, spark.read.schema(schema).parquet(str(path)).count())
        for path in directories
    ]
    assert row_counts == [
        ("changes", 3),
        ("changes", 1),
        ("changes", 2),
        ("changes", 1),
        ("merged", 4),
        ("changes", 0),
    ]


def test_single_key_batch_reads_and_compacts_one_bucket(spark, tmp_path):
    df = spark.range(400).selectExpr("id AS key", "0 AS value")
    table = KeyedTable(
        spark, str(tmp_path), ["key"], df.schema, max_changes=0, buckets=8
    )
    single_key_df = df.filter("key = 5")
    table.upsert(df, 0)
    assert (
        len({Path(file).parent for file in table.read(single_key_df).inputFiles()}) == 1
    )
    table.upsert(single_key_df.selectExpr("key", "1 AS value"), 1)
    assert len(list(tmp_path.glob("*/merged/key_bucket=*"))) == 1
    assert table.read().selectExpr("count(*)", "sum(value)").first() == (400, 1)
