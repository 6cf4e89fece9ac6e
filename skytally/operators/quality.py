"""Data quality checks for the monthly means: missing, sparse, duplicate and implausible data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.cells import (
    flagged_number,
    number,
    snap_to_zero,
    trim_whitespace,
)
from skytally.functions.times import (
    SECONDS_PER_HOUR,
    to_day,
    first_day,
    format_month,
    timestamp_to_seconds,
)
from skytally.layout import (
    DEW_POINT,
    HOURLY_FIELDS,
    LOCATION_COLUMNS,
    TEMPERATURE,
    WIND_SPEED,
)
from skytally.operators.groups import number_rows
from skytally.operators.means import aggregate_by_day, aggregate_by_month
from skytally.operators.readings import (
    cell_counts,
    drop_header_rows,
    timed_rows,
    cast_numeric_fields,
)
from skytally.operators.runs import value_runs
from skytally.operators.series import by_hour

# Field pairs where the first value cannot physically exceed the second.
UPPER_BOUND_RULES = {
    "dew_point_above_temperature": (DEW_POINT, TEMPERATURE),
    "wet_bulb_above_temperature": ("HourlyWetBulbTemperature", TEMPERATURE),
    "wind_above_gust": (WIND_SPEED, "HourlyWindGustSpeed"),
}


def field_profile(observations: DataFrame) -> DataFrame:
    """Count empty, numeric, flagged and other values per file year and hourly field."""
    value_counts = (
        cell_counts(drop_header_rows(observations), ["file_year"], HOURLY_FIELDS)
        .groupBy(
            "file_year",
            "field",
            "value",
            F.coalesce(trim_whitespace("cell"), F.lit("")).alias("text"),
        )
        .agg(F.sum("n").alias("n"))
    )
    category = (
        F.when(F.col("text") == "", "n_empty")
        .when(F.col("value").isNotNull(), "n_numbers")
        .when(flagged_number("text").isNotNull(), "n_flagged")
        .otherwise("n_other")
    )
    category_counts = [
        F.sum(F.when(F.col("tally") == name, F.col("n")).otherwise(0)).alias(name)
        for name in ("n_empty", "n_numbers", "n_flagged", "n_other")
    ]
    most_frequent_other = F.min(
        F.when(F.col("tally") == "n_other", F.struct(-F.col("n"), "text"))
    )
    return (
        value_counts.withColumn("tally", category)
        .groupBy("file_year", "field")
        .agg(
            *category_counts,
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
            most_frequent_other["text"].alias("top_other"),
        )
    )


def monthly_coverage(df: DataFrame) -> DataFrame:
    """Compute the fraction of hours with a temperature per location and month.

    Months without data between a location's first and last month are filled with zeros.
    """
    # Track each day's hours with a temperature in a bitmask to avoid a distinct count.
    hour_mask = F.expr(
        "bit_or(IF(temperature IS NULL, 0, shiftleft(1, hour(obs_time))))"
    )
    daily = aggregate_by_day(
        df,
        LOCATION_COLUMNS,
        F.count("*").alias("n_rows"),
        F.bit_count(hour_mask).alias("hours"),
    )
    monthly = aggregate_by_month(
        daily,
        LOCATION_COLUMNS,
        F.sum("n_rows").alias("n_rows"),
        F.count_if(F.col("hours") > 0).cast("int").alias("n_days"),
        F.sum("hours").cast("int").alias("n_hours"),
        time="day",
    ).withColumn("start", first_day("month"))
    next_start = F.lead("start").over(
        Window.partitionBy(*LOCATION_COLUMNS).orderBy("start")
    )
    filled = monthly.withColumn(
        "end", F.coalesce(F.add_months(next_start, -1), "start")
    ).withColumn(
        "day", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 MONTH")))
    )
    counts = {
        name: F.when(F.col("day") == F.col("start"), F.col(name)).otherwise(0)
        for name in ("n_rows", "n_days", "n_hours")
    }
    coverage = F.col("n_hours") / (24 * F.dayofmonth(F.last_day("day")))
    return filled.withColumns(counts).select(
        *LOCATION_COLUMNS,
        format_month("day").alias("month"),
        *counts,
        coverage.alias("coverage"),
    )


def cleaning_effects(df: DataFrame) -> DataFrame:
    """Compute monthly mean temperatures: raw, deduplicated, by hour and including suspect values.

    Readings roll up to hours and hours to months, so all four means come from one scan.
    """
    suspect_value = F.when(
        F.col(TEMPERATURE).contains("s"), flagged_number(TEMPERATURE, "s")
    )
    distinct_readings = df.groupBy(
        *LOCATION_COLUMNS,
        "station",
        "obs_time",
        "temperature",
        suspect_value.alias("suspect"),
    ).agg(F.count("*").alias("copies"))
    hourly = by_hour(
        distinct_readings,
        LOCATION_COLUMNS,
        F.expr("sum(temperature * copies) AS total"),
        F.expr("sum(copies) FILTER (WHERE temperature IS NOT NULL) AS n"),
        F.expr("sum(temperature) AS distinct_total"),
        F.expr("count(temperature) AS distinct_n"),
        F.expr("sum(coalesce(temperature, suspect) * copies) AS lenient_total"),
        F.expr(
            "sum(copies) FILTER (WHERE coalesce(temperature, suspect) IS NOT NULL) AS lenient_n"
        ),
    )
    return aggregate_by_month(
        hourly,
        LOCATION_COLUMNS,
        F.expr("try_divide(sum(total), sum(n)) AS plain"),
        F.expr("try_divide(sum(distinct_total), sum(distinct_n)) AS without_repeats"),
        F.expr("avg(total / n) AS by_hour"),
        F.expr("try_divide(sum(lenient_total), sum(lenient_n)) AS with_suspect"),
        time="hour_start",
    )


def suspect_temperatures(
    df: DataFrame,
    max_gap_hours: int = 6,
    min_spike_degrees: float = 20.0,
    min_stuck_points: int = 6,
    min_stuck_hours: int = 12,
) -> DataFrame:
    """Detect spikes and stuck sensors in each station's series of `temperature_rows`.

    Consecutive points at most ``max_gap_hours`` apart count as adjacent. A spike is far above or
    far below both adjacent points; a stuck sensor repeats one value over at least
    ``min_stuck_points`` adjacent points spanning at least ``min_stuck_hours``.
    """
    points = df.groupBy("station", "obs_time").agg(F.max("temperature").alias("value"))

    def hours_between(start_col: str, end_col: str) -> Column:
        return (
            timestamp_to_seconds(end_col) - timestamp_to_seconds(start_col)
        ) / SECONDS_PER_HOUR

    deltas = [F.col("value") - F.col(f"{side}.value") for side in ("before", "after")]
    is_spike = (
        (F.col("n_points") == 1)
        & (
            (F.least(*deltas) >= min_spike_degrees)
            | (F.greatest(*deltas) <= -min_spike_degrees)
        )
        & (hours_between("before.time", "first_time") <= max_gap_hours)
        & (hours_between("last_time", "after.time") <= max_gap_hours)
    )
    is_stuck = (F.col("n_points") >= min_stuck_points) & (
        hours_between("first_time", "last_time") >= min_stuck_hours
    )
    return value_runs(
        points, ["station"], max_gap_hours * SECONDS_PER_HOUR, keep=is_spike | is_stuck
    ).select(
        "station",
        F.when(is_spike, "spike").otherwise("stuck").alias("kind"),
        "first_time",
        "last_time",
        "n_points",
        F.col("value").alias("temperature"),
    )


def station_location_history(df: DataFrame) -> DataFrame:
    """Build a versioned history (SCD Type 2) of each station's coordinates.

    If rows with the same timestamp conflict, the location that sorts last is used.
    """
    points = df.groupBy("station", "obs_time").agg(
        F.max(F.struct(*LOCATION_COLUMNS)).alias("value")
    )
    intervals = value_runs(points, ["station"]).selectExpr(
        "station",
        "value.*",
        "first_time AS valid_from",
        "after.time AS valid_to",
        "n_points AS n_times",
    )
    version = (F.col("pos") + 1).cast("int").alias("version")
    numbered = number_rows(intervals, ["station"], ["valid_from"])
    return numbered.select(
        "station", version, *LOCATION_COLUMNS, "valid_from", "valid_to", "n_times"
    )


def reconcile_summaries(observations: DataFrame) -> DataFrame:
    """Compare each station's computed monthly mean with its latest reported monthly mean."""
    readings = timed_rows(
        observations, "REPORT_TYPE", "MonthlyMeanTemperature", "received_at"
    )
    reported_mean = number("MonthlyMeanTemperature")
    is_summary = reported_mean.isNotNull() & (trim_whitespace("REPORT_TYPE") == "SOM")
    # Selecting the latest summary requires a sort, so pre-aggregate the many non-summary rows.
    totals = aggregate_by_month(
        readings.withColumn(
            "summary",
            F.when(is_summary, F.struct("received_at", reported_mean.alias("mean"))),
        ),
        ["station", "summary"],
        F.sum("temperature").alias("total"),
        F.count("temperature").alias("n"),
    )
    monthly = totals.groupBy("station", "month").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("computed"),
        F.max("summary")["mean"].alias("reported"),
        F.sum("n").alias("n_temperatures"),
    )
    return monthly.dropna(how="all", subset=["computed", "reported"]).select(
        "station",
        "month",
        snap_to_zero("computed").alias("computed"),
        snap_to_zero("reported").alias("reported"),
        snap_to_zero(F.col("computed") - F.col("reported")).alias("difference"),
        "n_temperatures",
    )


def count_rule_violations(observations: DataFrame) -> DataFrame:
    """Count checked and violating rows per station, month and violated physical rule.

    A row is checked against a rule only if both of the rule's fields are numeric.
    """
    fields = sorted({field for pair in UPPER_BOUND_RULES.values() for field in pair})
    rule_aggregates = [
        F.expr(
            f"struct(count({lower} > {upper}) AS n_checked,"
            f" count_if({lower} > {upper}) AS n_broken,"
            f" max({lower} - {upper}) AS worst) AS {rule}"
        )
        for rule, (lower, upper) in UPPER_BOUND_RULES.items()
    ]
    return (
        aggregate_by_month(
            cast_numeric_fields(timed_rows(observations, *fields), fields),
            ["station"],
            *rule_aggregates,
        )
        .unpivot(["station", "month"], list(UPPER_BOUND_RULES), "rule", "tally")
        .select("station", "month", "rule", "tally.*")
        .filter("n_broken > 0")
    )


def delivery_delays(df: DataFrame) -> DataFrame:
    """Count rows per month and arrival delay in days, with the cumulative fraction received.

    This shows how much late data a given cutoff would exclude. Requires a ``received_at`` column.
    """
    delays = df.withColumn(
        "delay_days", F.datediff(to_day("received_at"), to_day("obs_time"))
    )
    month_window = Window.partitionBy("month")
    cumulative_share = F.sum("n_rows").over(month_window.orderBy("delay_days")) / F.sum(
        "n_rows"
    ).over(month_window)
    counts = aggregate_by_month(delays, ["delay_days"], F.count("*").alias("n_rows"))
    return counts.select(
        "month", "delay_days", "n_rows", cumulative_share.alias("share_arrived")
    )
