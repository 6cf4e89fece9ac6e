"""Parse raw cells as numbers. Missing values are null, never NaN, so aggregates skip them."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
ASCII_WHITESPACE = " \t\n\v\f\r"

# Differences smaller than this are floating-point error caused by summation order.
TOLERANCE = 1e-9


def as_column(column: Column | str) -> Column:
    """Accept a Column or a column name, as built-in Spark functions do, and return a Column."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row. Select it with an alias.

    Predicate pushdown normally copies a computed column's expression into any filter on it.
    A single-row generator yields the same value but keeps those filters from being pushed down.
    """
    return F.explode(F.array(expression))


def trim_whitespace(cell: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(cell, F.lit(ASCII_WHITESPACE))


def number(cell: Column | str) -> Column:
    """Parse a cell as a finite decimal number, or return null.

    Flagged values such as ``45s`` count as missing. The regex check runs first because a plain
    cast also accepts ``45d``, ``0x1p3`` and ``NaN``, and a single NaN would propagate to the mean.
    """
    cell = as_column(cell)
    parsed = F.when(cell.rlike(rf"\A\s*+{DECIMAL_PATTERN}\s*+\z"), cell).cast("double")
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e999 into NaN.
    return nan_to_null(parsed % math.inf)


def short_number(name: str) -> Column:
    """Parse like `number`, with a much faster path for one- and two-digit values.

    Use it on only a few columns per query, or the generated code grows too large for the JIT.
    """
    last_byte = f"substr(binary({name}), -1)"
    is_short_int = F.expr(
        f"octet_length({name}) <= 2 AND {name} >= '0' AND {name} < ':'"
        f" AND {last_byte} >= binary('0') AND {last_byte} <= binary('9')"
    )
    return F.when(is_short_int, F.expr(f"double(int({name}))")).otherwise(number(name))


def flagged_number(cell: Column | str, flags: str = "A-Za-z") -> Column:
    """Parse the number in a cell that ends in one of the flag letters, such as 45 for ``45s``."""
    return number(
        F.regexp_extract(cell, rf"\A\s*+({DECIMAL_PATTERN})[{flags}]\s*+\z", 1)
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def snap_to_zero(value: Column | str) -> Column:
    """Replace values within `TOLERANCE` of zero with 0, so rounding error cannot set the sign."""
    value = as_column(value)
    return F.when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to a range, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)
