"""Format and parse text export lines: ``('40.5', '-74.0', [[20.0, 8.5], [nan, 4.0]])``."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.cells import DECIMAL_PATTERN, as_column

LINE_SUFFIX = "])"

_QUOTED_PATTERN = r"'((?:[^'\\]++|\\.)*+)'"
_LOCATION_PATTERN = rf"\A\({_QUOTED_PATTERN}, {_QUOTED_PATTERN}, "

# NumPy 2 prints scalars as constructor calls, so output from Python jobs may use either format.
_NUMPY_FLOAT_PREFIXES = ("np.float32(", "np.float64(")
_VALUE_PATTERN = rf"(?:{DECIMAL_PATTERN}|nan|(?:{'|'.join(map(re.escape, _NUMPY_FLOAT_PREFIXES))})(?:{DECIMAL_PATTERN}|nan)\))"
_VALUE_LIST_PATTERN = rf"\[{_VALUE_PATTERN}(?:, {_VALUE_PATTERN})*+\]"
_AVERAGES_LINE_PATTERN = rf"\A\('[^'\\]*+', '[^'\\]*+', \[{_VALUE_LIST_PATTERN}(?:, {_VALUE_LIST_PATTERN})*+\]\)\z"


def quoted(text: Column | str) -> Column:
    """Wrap a string in single quotes, escaping backslashes and quotes. Null becomes ``''``."""
    escaped = F.regexp_replace(F.coalesce(text, F.lit("")), r"['\\]", r"\\$0")
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def format_double(value: Column | str) -> Column:
    """Format a double with round-trip precision, or as ``nan`` if it is null or not finite."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value.cast("string")).otherwise("nan")


def format_inner_list(*items: Column) -> Column:
    """Join preformatted items into a comma-separated list in square brackets."""
    return F.concat(F.lit("["), F.concat_ws(", ", *items), F.lit("]"))


def format_location_line(inner_lists: Column) -> Column:
    """Build an export line from a row's ``lat``, ``lon`` and a string of formatted inner lists."""
    return F.concat(format_line_prefix(), inner_lists, F.lit(LINE_SUFFIX))


def format_line_prefix() -> Column:
    """Build the ``lat`` and ``lon`` prefix that precedes a line's first inner list."""
    return F.concat(F.lit("("), quoted("lat"), F.lit(", "), quoted("lon"), F.lit(", ["))


def parse_line_location(line: Column | str) -> dict[str, Column]:
    """Parse ``lat`` and ``lon`` from the start of a line. Empty strings become null."""

    def extract_coordinate(group: int) -> Column:
        text = F.regexp_replace(
            F.regexp_extract(line, _LOCATION_PATTERN, group), r"\\(.)", "$1"
        )
        return F.nullif(text, F.lit(""))

    return {"lat": extract_coordinate(1), "lon": extract_coordinate(2)}


def count_inner_lists(line: Column | str) -> Column:
    """Count the inner lists in a line, ignoring brackets inside quoted strings."""
    brackets = F.regexp_replace(line, rf"(?:{_QUOTED_PATTERN}|[^'\[]++)++", "")
    return (F.octet_length(brackets) - 1).cast("long")


def parse_line_averages(line: Column | str) -> Column:
    """Parse an averages line into one array of values per month, or null if it is malformed."""
    line = as_column(line)
    values_text = F.substring_index(F.substring_index(line, "[[", -1), "]]", 1)
    for token in (*_NUMPY_FLOAT_PREFIXES, ")", " "):
        values_text = F.replace(values_text, F.lit(token))
    months = F.transform(
        F.split(values_text, r"\],\["),
        lambda month: F.transform(
            F.split(month, ","),
            lambda value: F.when(value != "nan", value).cast("double"),
        ),
    )
    has_overflow = F.exists(
        F.flatten(months), lambda value: F.abs(value).eqNullSafe(math.inf)
    )
    # Only an exponent or hundreds of digits can overflow, so other lines are parsed just once.
    may_overflow = line.contains("e") | line.contains("E") | line.rlike(r"\d{300}")
    return F.when(
        line.rlike(_AVERAGES_LINE_PATTERN) & ~(may_overflow & has_overflow), months
    )
