"""Helpers for station-local timestamps, which have no time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight saving gap. The functions in this module do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.cells import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SEASONS = ("DJF", "MAM", "JJA", "SON")

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\z"
# Fast path: a few byte checks detect the usual zero-padded format at a tenth of the regex's cost.
# They rule out a sign, time zone or fraction, and the cast then validates the digits.
_PADDED_TIMESTAMP_CHECK_SQL = """
    length({0}) = 19 AND {0} >= binary('1')
    AND substr({0}, 5, 1) = binary('-') AND substr({0}, 11, 1) = binary('T')
    AND substr({0}, 14, 1) = binary(':') AND substr({0}, 17, 1) = binary(':')
    AND substr({0}, 19) >= binary('0') AND substr({0}, 19) <= binary('9')
"""
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_time(text: str, strict: bool = False) -> Column:
    """Parse a ``Y-M-DTH:M:S`` string column. Invalid values become null, or raise if ``strict``."""
    has_valid_format = F.expr(
        _PADDED_TIMESTAMP_CHECK_SQL.format(f"binary({text})")
    ) | F.col(text).rlike(_TIMESTAMP_PATTERN)
    timestamp = F.when(has_valid_format, F.col(text)).try_cast("timestamp_ntz")
    return F.coalesce(timestamp, bad_date_error(text)) if strict else timestamp


def bad_date_error(text: Column | str) -> Column:
    """Fail the job with a message that shows the offending DATE."""
    return F.raise_error(F.format_string("DATE is not a time: %s", text))


def to_day(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def format_month(timestamp: Column | str) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return F.substring(to_day(timestamp).cast("string"), 1, 7)


def first_day(month: Column | str) -> Column:
    """Return the first day of a ``YYYY-MM`` month."""
    return as_column(month).cast("date")


def extract_year(month: Column | str) -> Column:
    """Extract the year from a ``YYYY-MM`` string."""
    return F.substring(month, 1, 4).cast("int")


def calendar_month(month: Column | str) -> Column:
    """Extract the month number (1 to 12) from a ``YYYY-MM`` string."""
    return F.substring(month, 6, 2).cast("int")


def season(month_number: Column) -> Column:
    """Return the meteorological season of a month number, such as ``DJF``."""
    return F.get(F.lit(list(SEASONS)), (month_number % 12 / 3).cast("int"))


def timestamp_to_seconds(timestamp: Column | str) -> Column:
    """Return seconds since 0001-01-01.

    The result is never negative, and days start at multiples of `SECONDS_PER_DAY`.
    """
    return (as_column(timestamp) - F.expr(_EPOCH_SQL)).cast("long")


def get_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period, such as an hour, containing a timestamp."""
    return F.floor(timestamp_to_seconds(timestamp) / period_seconds)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. Inverse of `timestamp_to_seconds`."""
    return F.expr(_EPOCH_SQL) + F.expr("INTERVAL 1 SECOND") * seconds
