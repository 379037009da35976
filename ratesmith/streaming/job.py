"""Streaming file sources, deduplication, and append and upsert sinks."""

import posixpath
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratesmith.schema import TABLE_SCHEMAS, require_columns
from ratesmith.sources.storage import join_path, list_names, own_scratch, write_table
from ratesmith.sources.tables import create_small_table, table_path
from ratesmith.streaming.keyed_table import SHUFFLE_HASH, KeyedTable

MAX_BATCH_BYTES = 4 << 30


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, using its declared schema and a bounded micro-batch size."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # The default maxFileAge skips files whose timestamp is more than a week older than the newest file's.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxFileAge="36500d", **limit
    )
    path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", table_path(spark, folder, name))
    _validate_source_schema(spark, path, name)
    # The file source accepts a directory or a glob, and only a glob can also match a single file.
    parent, basename = posixpath.split(path)
    return reader.parquet(join_path(parent, f"{{{basename}}}"))


def _validate_source_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail on missing declared columns, which would otherwise be read as null. An empty source is allowed."""
    try:
        require_columns(
            spark.read.parquet(path), *TABLE_SCHEMAS[name].names, table=name
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


def deduplicate_stream(
    stream: DataFrame, key: str, event_time: str, horizon: str | None = None
) -> DataFrame:
    """Deduplicate a stream, keeping the first record for each ``key``. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily duplicated row
    does not cause skew. A key is new if it was first and last seen in the same micro-batch.

    State grows with the number of keys. To bound it, set ``horizon`` to a watermark delay such as ``"90 days"``;
    rows that arrive later than that are dropped.
    """
    df = stream.withWatermark(event_time, horizon) if horizon else stream
    grouped = df.withColumn("batch_time", current_timestamp()).groupBy(key, event_time)
    first_values = (
        first(name).alias(name)
        for name in stream.columns
        if name not in (key, event_time)
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return grouped.agg(is_new, *first_values).filter("is_new").select(*stream.columns)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, ready to start. ``result`` reads its output table."""

    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, passing options such as ``processingTime`` to ``DataStreamWriter.trigger``."""
        return (
            self.writer.option(
                "checkpointLocation", join_path(self.folder, "checkpoint")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def append_job(
    stream: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that appends each micro-batch as a partition of the Parquet table ``folder/table``.

    A replayed batch overwrites its partition. ``transform`` is applied to each batch, for operations that
    streaming DataFrames do not support.
    """
    spark = stream.sparkSession
    path = join_path(folder, "table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with own_scratch():
            write_table(transform(batch_df), path, f"batch={batch_id}")

    def read_output() -> DataFrame:
        if not any(name.startswith("batch=") for name in list_names(spark, path)):
            return transform(create_small_table(spark, [], stream.schema))
        return spark.read.parquet(path).drop("batch")

    return StreamJob(
        stream.writeStream.outputMode("update").foreachBatch(append_batch),
        folder,
        read_output,
    )


def upsert_job(
    totals: DataFrame, folder: str, key: Sequence[str], buckets: int | None = None
) -> StreamJob:
    """Build a job that upserts the updated rows of a streaming aggregation into the keyed table ``folder/table``."""
    path = join_path(folder, "table")
    table = KeyedTable(
        totals.sparkSession,
        path,
        key,
        totals.schema,
        buckets=buckets,
        hash_function=SHUFFLE_HASH,
    )
    return StreamJob(
        totals.writeStream.outputMode("update").foreachBatch(table.upsert),
        folder,
        table.read,
    )
