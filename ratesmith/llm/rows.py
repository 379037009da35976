"""Helpers for attaching results to input rows while avoiding column name collisions and hot-key skew."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from ratesmith.functions.columns import evaluate_once
from ratesmith.operators.combine import skew_left_join, find_hot_keys

_HOT_KEY_ROWS = 1000


def unique_column_name(df: DataFrame, prefix: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_derived_columns(
    df: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate ``value`` once per row, and add or replace the columns that ``derive_columns`` builds from it."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, evaluate_once(value))
        .withColumns(derive_columns(col(temp_col)))
        .drop(temp_col)
    )


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add or replace a column for each named field of ``struct``."""
    return with_derived_columns(
        df, struct, lambda value: {name: value[name] for name in field_names}
    )


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Left join to a materialized lookup with one row per key, using its ``count_col`` column to detect hot keys."""
    return skew_left_join(
        df, lookup, key, find_hot_keys(lookup, key, count_col, _HOT_KEY_ROWS)
    )


def document_key(key: str, text_col: str) -> Column:
    """Build a join key from the id and a hash of the text.

    The hash distinguishes documents with null or duplicate ids, and the id spreads identical texts across partitions.
    """
    return F.struct(col(key).alias("id"), xxhash64(text_col).alias("digest")).alias(
        "document"
    )


def join_annotations(
    documents: DataFrame,
    key: Column,
    annotations: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``annotations`` and apply ``derive_columns`` to the matched row, as a struct (null if unmatched).

    ``annotations`` must be unique on its ``document`` column, which is joined to ``key``. It grows with the corpus
    but is much narrower than ``documents``, so a shuffle hash join is used to avoid sorting the text.
    """
    key_col = unique_column_name(documents, "document")
    struct_col = unique_column_name(documents, "findings")
    # A separate join key column lets Spark prune the text before the shuffle when the output does not need it.
    packed = annotations.select(
        col("document").alias(key_col), F.struct("*").alias(struct_col)
    )
    joined = documents.withColumn(key_col, key).join(
        packed.hint("shuffle_hash"), key_col, "left"
    )
    return joined.withColumns(derive_columns(col(struct_col))).drop(key_col, struct_col)


def filter_by_annotation(
    documents: DataFrame,
    text_col: str,
    annotate: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter documents by a ``condition`` on the columns that ``annotate`` adds, returning the original rows."""
    wrapped = documents.select(col(text_col).alias("text"), F.struct("*").alias("row"))
    return annotate(wrapped).filter(condition).select("row.*")
