"""Join and union helpers for DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, isnotnull, isnull, lit

HOT_KEY_ROWS = 100_000
_MAX_HOT_KEYS = 4096


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name in a leading ``source_col`` column."""
    labelled_dfs = (
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def find_hot_keys(
    key_counts_df: DataFrame, key: str, count_col: str, min_rows: int = HOT_KEY_ROWS
) -> list:
    """Return the most frequent keys with at least ``min_rows`` rows, given a DataFrame with one row per key.

    The list is capped at ``_MAX_HOT_KEYS``. Any key past the cap has at most 1/4096 of the rows and is joined normally.
    """
    hot_keys_df = key_counts_df.filter((col(count_col) >= min_rows) & isnotnull(key))
    return [
        row[0]
        for row in hot_keys_df.orderBy(desc(count_col))
        .limit(_MAX_HOT_KEYS)
        .select(key)
        .collect()
    ]


def skew_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: Sequence = ()
) -> DataFrame:
    """Left join to ``lookup_df``, which must have one row per join key, avoiding partition skew from hot keys.

    Rows matching ``hot_keys`` skip the shuffle and use a broadcast join with at most one lookup row per hot key.
    """
    if not hot_keys:
        return df.join(lookup_df, key, "left")
    is_hot_key = col(key).isin(list(hot_keys))
    hot_joined_df = df.filter(is_hot_key).join(
        broadcast(lookup_df.filter(is_hot_key)), key, "left"
    )
    return (
        df.filter(~is_hot_key | isnull(key))
        .join(lookup_df, key, "left")
        .unionByName(hot_joined_df)
    )
