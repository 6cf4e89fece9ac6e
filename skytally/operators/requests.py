"""Process a table of field requests (``request_id``, ``patterns``) in one scan of the data."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import snap_to_zero
from skytally.functions.times import extract_year
from skytally.layout import COLUMNS, HOURLY_FIELDS, LOCATION_COLUMNS, TEMPERATURE
from skytally.operators.means import location_means, monthly_means
from skytally.operators.readings import (
    cell_counts,
    drop_header_rows,
    timed_rows,
    cast_numeric_fields,
)


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only; ``lower`` would also fold the Kelvin sign, say, into ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _selected_fields() -> Column:
    def matches_any_pattern(field: Column) -> Column:
        return F.exists(
            "patterns",
            lambda pattern: _ascii_lower(field).contains(_ascii_lower(pattern)),
        )

    return F.filter(F.lit(list(HOURLY_FIELDS)), matches_any_pattern)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request and matching hourly field, with a null field if none match."""
    exploded_fields = F.posexplode_outer(_selected_fields()).alias("pos", "field")
    column_index = F.find_in_set(F.col("field"), F.lit(",".join(COLUMNS))) - 1
    return requests.select("request_id", exploded_fields).select(
        "request_id", "field", "pos", column_index.alias("column_index")
    )


def unmatched_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that match no fields, with a user-facing ``error`` message."""
    unmatched = requests.filter(F.size(_selected_fields()) == 0)
    return unmatched.withColumn("error", F.lit("no hourly field matches the patterns"))


def _collect_requested_fields(selections: DataFrame) -> list[str]:
    """Collect the distinct requested fields (at most 16) so the scan can prune other columns."""
    requested_fields = {
        row.field for row in selections.select("field").distinct().collect()
    }
    return [field for field in HOURLY_FIELDS if field in requested_fields] or [
        TEMPERATURE
    ]


def field_inventory(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return `resolve_requests` with ``n_numbers``, the count of numeric values in each field."""
    selections = resolve_requests(requests)
    counts = (
        cell_counts(
            drop_header_rows(observations), [], _collect_requested_fields(selections)
        )
        .groupBy("field")
        .agg(F.expr("sum(IF(value IS NULL, 0, n)) AS n"))
    )
    # Safe to broadcast: one row per hourly field, so at most 16.
    return selections.join(F.broadcast(counts), "field", "left").selectExpr(
        *selections.columns, "IF(field IS NULL, NULL, coalesce(n, 0)) AS n_numbers"
    )


def requested_means(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Average the monthly means per request, selected field, location and year.

    Each field is aggregated once and then joined to all the requests that select it.
    """
    selections = resolve_requests(requests).select("request_id", "field")
    fields = _collect_requested_fields(selections)
    monthly = (
        monthly_means(
            cast_numeric_fields(timed_rows(observations, *fields), fields), fields
        )
        .withColumn("year", extract_year("month"))
        .unpivot([*LOCATION_COLUMNS, "year"], fields, "field", "value")
        .dropna(subset="value")
    )
    yearly = location_means(monthly, ["value"], within=["field", "year"])
    return yearly.join(selections, "field").select(
        "request_id",
        "field",
        *LOCATION_COLUMNS,
        "year",
        "n_months",
        snap_to_zero("value").alias("value")
    )
