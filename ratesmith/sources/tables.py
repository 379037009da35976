"""Read input tables with schema validation, create small result tables, and repartition scans."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ratesmith.schema import TABLE_SCHEMAS, require_columns
from ratesmith.sources.storage import exists, join_path

_ROWS_PER_JOIN_TASK = 400_000


def _find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    paths = (join_path(folder, name + suffix) for suffix in (".parquet", "", ".csv"))
    return next((path for path in paths if exists(spark, path)), None)


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return _find_table(spark, folder, name) is not None


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve a table's path, trying ``<name>.parquet``, the Parquet directory ``<name>``, then ``<name>.csv``."""
    if path := _find_table(spark, folder, name):
        return path
    raise FileNotFoundError(f"there is no table {name} in {folder}")


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, matching columns by header. Malformed values fail the job instead of becoming null."""
    data_types = {field.name: field.dataType for field in schema}
    headers = spark.read.csv(path, header=True).columns
    csv_schema = StructType(
        [
            StructField(name, data_types.get(name.lower(), StringType()))
            for name in headers
        ]
    )
    return spark.read.csv(
        path, csv_schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_as_stored(
    spark: SparkSession, folder: str, name: str, required: Sequence[str] | None = None
) -> DataFrame:
    """Read all stored columns and validate that the ``required`` ones (default: all declared columns) are present.

    The stored schema is checked because reading Parquet with an explicit schema fills missing columns with nulls.
    """
    path = table_path(spark, folder, name)
    schema = TABLE_SCHEMAS[name]
    df = (
        _read_csv(spark, path, schema)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    require_columns(df, *(schema.names if required is None else required), table=name)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, selecting only its declared columns and casting them to their declared types."""
    columns = (
        f"cast({field.name} AS {field.dataType.simpleString()}) {field.name}"
        for field in TABLE_SCHEMAS[name]
    )
    return read_as_stored(spark, folder, name).selectExpr(*columns)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as coefficients. NaN and infinite values become null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        dict(zip(struct.names, map(_non_finite_to_none, row), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _non_finite_to_none(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files before expensive per-row work. Large scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition a large scan by the join ``key`` to bound the number of rows each task sorts.

    By default Spark uses at most the session's shuffle partition count, regardless of input size.
    Small scans are returned unchanged.
    """
    num_tasks = math.ceil(df.count() / _ROWS_PER_JOIN_TASK)
    return (
        df.repartition(num_tasks, key)
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else df
    )
