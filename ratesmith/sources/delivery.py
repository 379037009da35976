"""Ingestion of unquoted CSV files: parsing, validation and quarantine.

Every line gets exactly one outcome, so the accepted, rejected and skipped counts sum to the input line count.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StructType,
)

from ratesmith.functions.columns import evaluate_once, stack_rows
from ratesmith.functions.parsing import parse_decimal, parse_integer
from ratesmith.schema import (
    CLAIM_COUNT,
    DELIVERED_LINES,
    EXPOSURE,
    POLICY_KEY,
    require_columns,
)
from ratesmith.sources.storage import materialize

ACCEPTED = "accepted"
SKIPPED = ("empty", "header")

# Fields that must be non-null in any schema that includes them.
_MANDATORY = (POLICY_KEY, CLAIM_COUNT, EXPOSURE)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, file_name, raw_line)``, with 1-based line numbers and full file paths.

    Large files are read in several splits. Lines are numbered per split, then offset by the earlier splits' line counts.
    """
    metadata = col("_metadata.file_path").alias("file_name"), col(
        "_metadata.file_block_start"
    ).alias("split")
    lines = materialize(
        spark.read.text(path).select(
            *metadata, monotonically_increasing_id().alias("serial"), "value"
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_id = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = materialize(
        splits.select(
            "file_name", "split", (last_line_id - col("last_serial")).alias("shift")
        )
    )
    lines_with_offsets = lines.join(offsets, ["file_name", "split"])
    return lines_with_offsets.selectExpr(
        "serial + shift AS line_id", "file_name", "value AS raw_line"
    )


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(raw_value, data_type)
    return (
        parse_decimal(raw_value)
        if isinstance(data_type, DoubleType)
        else when(raw_value != "", raw_value)
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into the typed columns of ``schema`` and set ``outcome`` from the first matching rule.

    Values are not trimmed or unquoted, and empty fields become null.
    """
    require_columns(lines, *DELIVERED_LINES.names, table="the delivery")
    # One extra field is enough to reject a line, so limit the split to avoid fully tokenizing long malformed lines.
    split_df = lines.withColumn(
        "_fields", evaluate_once(split("raw_line", ",", len(schema) + 1))
    )
    raw_values = {
        name: get("_fields", index) for index, name in enumerate(schema.names)
    }
    typed_df = split_df.select(
        "*",
        stack_rows(
            [
                {
                    field.name: _parse_field(raw_values[field.name], field.dataType)
                    for field in schema
                }
            ]
        ),
    )

    numeric_columns = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    bad_number_checks = [
        isnull(name) & (raw_values[name] != "") for name in numeric_columns
    ]
    missing_value_checks = [isnull(name) for name in schema.names if name in _MANDATORY]
    outcome = (
        when(col("raw_line") == "", "empty")
        .when(col("raw_line").startswith(f"{schema.names[0]},"), "header")
        .when(size("_fields") != len(schema), "field_count")
        .when(reduce(or_, bad_number_checks, lit(False)), "bad_number")
        .when(reduce(or_, missing_value_checks, lit(False)), "missing_value")
        .otherwise(ACCEPTED)
    )
    return typed_df.withColumn("outcome", outcome).drop("_fields")


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, with their source ``line_id`` and ``file_name``."""
    return parsed_df.filter(col("outcome") == ACCEPTED).drop("raw_line", "outcome")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine, with the rejection ``reason``."""
    rejected_df = parsed_df.filter(~col("outcome").isin(ACCEPTED, *SKIPPED))
    return rejected_df.select(
        "line_id", "file_name", col("outcome").alias("reason"), "raw_line"
    )


def outcomes_by_file(parsed_df: DataFrame) -> DataFrame:
    """Return the line count and first line number for each file and outcome."""
    return parsed_df.groupBy("file_name", "outcome").agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )
