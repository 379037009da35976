"""Strict parsers for numeric strings.

A plain cast is too permissive: it accepts ``5d``, ``NaN``, ``Infinity`` and padded text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, rlike, when
from pyspark.sql.types import DataType

# Possessive quantifiers prevent backtracking, so matching stays linear on very long malformed input.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves a finite value and turns an infinite one into NaN. Unlike a comparison, it
    # references the expression only once, which keeps generated methods small enough for the JVM to compile.
    return nanvl(value % float("inf"), lit(None))


def _full_match_or_null(text: Column, pattern: str) -> Column:
    return when(rlike(text, lit(rf"\A{pattern}\z")), text)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``, returning null if invalid or out of range."""
    return _full_match_or_null(text, _INTEGER_PATTERN).try_cast(data_type)


def parse_decimal(text: Column, allow_padding: bool = False) -> Column:
    """Parse an ASCII decimal with optional sign and exponent as a double, returning null if invalid or not finite."""
    pattern = f" *+{_DECIMAL_PATTERN} *+" if allow_padding else _DECIMAL_PATTERN
    return finite_or_null(_full_match_or_null(text, pattern).try_cast("double"))
