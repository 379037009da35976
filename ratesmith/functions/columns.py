"""Small expression builders shared by the operators."""

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    named_struct,
    try_divide,
    when,
)

from ratesmith.schema import NA_LEVEL

ColumnOrName = Column | str

_LEVELS_PER_SCAN = 32


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_double(name: str) -> Column:
    """Cast a column to double and replace NaN with null, as Spark would treat NaN as the largest value."""
    return expr(f"nanvl(cast({quoted(name)} AS double), NULL)")


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a rate, which by convention is 0 when the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(column: ColumnOrName) -> Column:
    return coalesce(F.sum(column), lit(0))


def floor_at_zero(value: Column) -> Column:
    """Return ``max(value, 0)``, preserving nulls, which ``greatest`` alone would turn into 0."""
    return when(isnotnull(value), greatest(value, lit(0.0)))


def as_factor_level(name: str, null_level: str = NA_LEVEL) -> Column:
    """Cast a factor to string without normalising it, treating null as a separate level."""
    return coalesce(expr(f"cast({quoted(name)} AS string)"), lit(null_level))


def array_sql(values: Iterable, element_type: str) -> str:
    """Return SQL for an array literal. It uses hex-encoded JSON to avoid escaping, and Spark constant-folds it."""
    return f"from_json(string(x'{json.dumps(list(values)).encode().hex()}'), 'array<{element_type}>')"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal in a single JVM call, whereas ``lit`` would make one call per element."""
    return expr(array_sql(values, element_type))


def level_code(name: str, levels: Sequence[str]) -> Column:
    """Return the zero-based index of a factor's value in ``levels``, or null if the value is null or unknown.

    Spark scans map literals linearly, so large sets of levels are first hashed into small buckets.
    """
    value_sql = f"cast({quoted(name)} AS string)"
    if len(levels) <= _LEVELS_PER_SCAN:
        code_map_sql = f"map_from_arrays({array_sql(levels, 'string')}, {array_sql(range(len(levels)), 'int')})"
        return expr(f"try_element_at({code_map_sql}, {value_sql})")
    buckets = [[] for _ in range(len(levels) // 4)]
    for code, level in enumerate(levels):
        buckets[zlib.crc32(level.encode()) % len(buckets)].append(code)
    bucket_index_sql = f"int(crc32({value_sql}) % {len(buckets)})"
    bucket_levels_sql = array_sql(
        ([levels[code] for code in bucket] for bucket in buckets), "array<string>"
    )
    position_sql = f"int(array_position(get({bucket_levels_sql}, {bucket_index_sql}), {value_sql})) - 1"
    return expr(
        f"get(get({array_sql(buckets, 'array<int>')}, {bucket_index_sql}), {position_sql})"
    )


def bin_index(name: str, bin_edges: Sequence[float]) -> Column:
    """Return the zero-based index of a value's right-closed bin: the number of ascending ``bin_edges`` below it."""
    value_sql = f"nanvl(cast({quoted(name)} AS double), NULL)"
    when_sql = " ".join(
        f"WHEN {value_sql} <= double('{edge!r}') THEN {i}"
        for i, edge in enumerate(map(float, bin_edges))
    )
    return expr(
        f"CASE {when_sql} WHEN {value_sql} IS NOT NULL THEN {len(bin_edges)} END"
    )


def stack_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Explode each input row into several rows, each given as a mapping from output column name to value."""
    structs = [
        named_struct(
            *(arg for name, value in row.items() for arg in (lit(name), value))
        )
        for row in rows
    ]
    return inline(array(*structs))


def unpivot_factors(factors: Sequence[str], null_level: str = NA_LEVEL) -> Column:
    """Unpivot factor columns into ``(factor, level)`` rows, so that a single aggregation covers all of them."""
    return stack_rows(
        {"factor": lit(name), "level": as_factor_level(name, null_level)}
        for name in factors
    )


def evaluate_once(value: ColumnOrName) -> Column:
    """Wrap an expression in a one-row generator, so that downstream filters reuse it instead of recomputing it."""
    return explode(array(value))
