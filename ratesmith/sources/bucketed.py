"""Read and write bucketed Parquet tables, which can be joined on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each call registers an external table under a unique name
and drops it afterwards. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratesmith.functions.columns import quoted
from ratesmith.sources.storage import join_path, qualified_uri, staged_table

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


@contextmanager
def _disable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable AQE, which would coalesce several buckets into one join task and force a sort on write."""
    previous_value = spark.conf.get(_ADAPTIVE_SETTING)
    spark.conf.set(_ADAPTIVE_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(_ADAPTIVE_SETTING, previous_value)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"ratesmith_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _location(spark: SparkSession, path: str) -> str:
    """Return a fully qualified location, since the catalog resolves relative paths against the warehouse directory."""
    return unquote(qualified_uri(spark, path))


def write_bucketed(
    df: DataFrame,
    folder: str,
    name: str,
    key: Sequence[str],
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a ``staged_table`` with one task per bucket. Join output with matching partitioning is not reshuffled."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *key)
        .write.partitionBy(*partition_by)
        .bucketBy(num_buckets, *key)
    )
    with staged_table(spark, folder, name) as staging_path, _temp_table_name(
        spark
    ) as table, _disable_adaptive_execution(spark):
        writer.saveAsTable(table, format="parquet", path=_location(spark, staging_path))


def read_bucketed(
    spark: SparkSession,
    folder: str,
    subfolders: Sequence[str],
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read ``subfolders`` of ``folder`` as one bucketed table. Each must contain files from ``write_bucketed``."""
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(map(quoted, key))}) INTO {num_buckets} BUCKETS LOCATION :pattern",
            {
                "pattern": join_path(
                    _location(spark, folder), "{" + ",".join(subfolders) + "}"
                )
            },
        )
        df = spark.table(table)
    # The glob pattern silently skips missing folders.
    if len({file.rpartition("/")[0] for file in df.inputFiles()}) < len(subfolders):
        raise FileNotFoundError(f"some stored buckets of {folder} are missing")
    return df
