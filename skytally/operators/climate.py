"""Daily, monthly and seasonal climate statistics computed from `timed_rows`.

Readings are first reduced to days, hours or months with map-side aggregation. Subsequent window
functions process at most one row per location and day, regardless of reporting frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.cells import number, evaluate_once, snap_to_zero
from skytally.functions.times import calendar_month, to_day, season, extract_year
from skytally.layout import CODED_FIELDS, LOCATION_COLUMNS
from skytally.operators.means import aggregate_by_day, aggregate_by_month
from skytally.operators.series import by_hour


def daily_summaries(rows: DataFrame) -> DataFrame:
    """Compute daily low, high and mean temperature, first time of the high, and mean wind speed."""
    # Group by temperature first to get one timestamp per value, so max_by has no ties.
    by_temperature = aggregate_by_day(
        rows,
        [*LOCATION_COLUMNS, "temperature"],
        F.count("temperature").alias("n"),
        F.min("obs_time").alias("first_time"),
        F.sum("wind_speed").alias("wind_total"),
        F.count("wind_speed").alias("wind_n"),
    )
    return by_temperature.groupBy(*LOCATION_COLUMNS, "day").agg(
        F.sum("n").alias("n_temperatures"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
        F.expr("try_divide(sum(temperature * n), sum(n))").alias("mean"),
        F.max_by("first_time", "temperature").alias("high_time"),
        F.expr("try_divide(sum(wind_total), sum(wind_n))").alias("wind_speed"),
    )


def daily_ranges(rows: DataFrame) -> DataFrame:
    """Compute ``low`` and ``high`` per location and day, dropping days without a temperature."""
    extremes = F.min("temperature").alias("low"), F.max("temperature").alias("high")
    return aggregate_by_day(rows, LOCATION_COLUMNS, *extremes).dropna(subset="low")


def diurnal_cycle(rows: DataFrame) -> DataFrame:
    """Average temperature by location, season and hour, with its departure from the season mean."""
    hourly = (
        rows.groupBy(
            *LOCATION_COLUMNS,
            season(F.month(to_day("obs_time"))).alias("season"),
            F.hour("obs_time").alias("hour"),
        )
        .agg(
            F.count("temperature").alias("n"), F.avg("temperature").alias("temperature")
        )
        .filter("n > 0")
    )
    season_mean = F.avg("temperature").over(
        Window.partitionBy(*LOCATION_COLUMNS, "season")
    )
    return hourly.withColumn(
        "departure", snap_to_zero(F.col("temperature") - season_mean)
    )


def monthly_anomalies(monthly: DataFrame) -> DataFrame:
    """Compute temperature anomalies relative to the location's normal for each calendar month.

    The anomaly is null if the calendar month has only one year of data, since that value is its
    own normal.
    """
    calendar_month_window = Window.partitionBy(*LOCATION_COLUMNS, "calendar_month")
    with_normals = monthly.withColumn("calendar_month", calendar_month("month")).select(
        *LOCATION_COLUMNS,
        "month",
        snap_to_zero("temperature").alias("temperature"),
        F.count("*").over(calendar_month_window).cast("int").alias("n_years"),
        snap_to_zero(F.avg("temperature").over(calendar_month_window)).alias("normal"),
    )
    anomaly = snap_to_zero(F.col("temperature") - F.col("normal"))
    return with_normals.withColumn("anomaly", F.when(F.col("n_years") > 1, anomaly))


def temperature_spells(
    rows: DataFrame,
    heat_threshold: float = 90.0,
    frost_threshold: float = 32.0,
    min_days: int = 3,
) -> DataFrame:
    """Find runs of consecutive days with ``high >= heat_threshold`` or ``low <= frost_threshold``."""
    is_heat = F.col("kind") == "heat"
    day_window = Window.partitionBy(*LOCATION_COLUMNS, "kind").orderBy("day")
    return (
        daily_ranges(rows)
        .withColumn("kind", F.explode(F.lit(["heat", "frost"])))
        .filter(
            F.when(is_heat, F.col("high") >= heat_threshold).otherwise(
                F.col("low") <= frost_threshold
            )
        )
        .withColumn("spell", F.unix_date("day") - F.row_number().over(day_window))
        .groupBy(*LOCATION_COLUMNS, "kind", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.when(is_heat, F.max("high")).otherwise(F.min("low")).alias("extreme"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("spell")
    )


def degree_days(rows: DataFrame, base_temperature: float = 65.0) -> DataFrame:
    """Compute heating and cooling degree days per location and month, with year-to-date totals."""
    excess = (F.col("low") + F.col("high")) / 2 - base_temperature
    monthly = aggregate_by_month(
        daily_ranges(rows),
        LOCATION_COLUMNS,
        F.count("*").cast("int").alias("n_days"),
        F.sum(F.greatest(F.lit(0.0), -excess)).alias("heating"),
        F.sum(F.greatest(F.lit(0.0), excess)).alias("cooling"),
        time="day",
    )
    ytd_window = Window.partitionBy(*LOCATION_COLUMNS, "year").orderBy("month")
    totals = {
        f"{name}_to_date": F.sum(name).over(ytd_window)
        for name in ("heating", "cooling")
    }
    return (
        monthly.withColumn("year", extract_year("month"))
        .withColumns(totals)
        .drop("year")
    )


def wind_vectors(rows: DataFrame) -> DataFrame:
    """Compute the mean wind vector per location and month. Requires ``HourlyWindDirection``.

    Calm readings count as the zero vector. Other readings without a valid direction are excluded.
    """
    speed = F.col("wind.speed")
    bearing = F.col("wind.bearing")
    wind = F.struct(
        F.col("wind_speed").alias("speed"),
        number("HourlyWindDirection").alias("bearing"),
    )
    valid_rows = rows.withColumn("wind", evaluate_once(wind)).filter(
        (speed == 0) | ((speed > 0) & bearing.between(0, 360))
    )
    angle = F.radians(F.coalesce(bearing, F.lit(0.0)))
    monthly = aggregate_by_month(
        valid_rows,
        LOCATION_COLUMNS,
        F.count("*").alias("n"),
        F.count_if(speed == 0).alias("n_calm"),
        snap_to_zero(F.avg(-speed * F.sin(angle))).alias("east"),
        snap_to_zero(F.avg(-speed * F.cos(angle))).alias("north"),
    )
    wind_from_direction = (F.degrees(F.atan2("east", "north")) + 180) % 360
    return monthly.withColumn("speed", F.hypot("east", "north")).withColumn(
        "direction", F.when(F.col("speed") > 0, wind_from_direction)
    )


def precipitation_totals(rows: DataFrame) -> DataFrame:
    """Compute precipitation totals per station and month. Requires ``HourlyPrecipitation``.

    Reports within a clock hour overlap, so the hourly amount is their maximum. Trace amounts
    count as 0.
    """
    is_trace = F.col("HourlyPrecipitation").rlike(r"\A\s*+T\s*+\z")
    amount = F.coalesce(number("HourlyPrecipitation"), F.when(is_trace, 0.0))
    hourly = by_hour(
        rows.withColumn("amount", evaluate_once(amount)).filter("amount >= 0"),
        ["station"],
        F.max("amount").alias("amount"),
        F.bool_or(is_trace).alias("trace"),
    )
    daily = hourly.groupBy("station", to_day("hour_start").alias("day")).agg(
        F.count("*").alias("n_hours"),
        F.sum("amount").alias("amount"),
        F.expr("count_if(amount > 0)").alias("n_wet"),
        F.expr("count_if(trace AND amount = 0)").alias("n_trace"),
    )
    return aggregate_by_month(
        daily,
        ["station"],
        F.sum("n_hours").cast("int").alias("n_hours"),
        F.sum("amount").alias("total"),
        F.sum("n_wet").cast("int").alias("n_wet_hours"),
        F.sum("n_trace").cast("int").alias("n_trace_hours"),
        F.max("amount").alias("max_day"),
        time="day",
    )


def code_frequencies(rows: DataFrame) -> DataFrame:
    """Compute the frequency of each sky and weather code per location and month.

    Requires the `CODED_FIELDS` columns. A code is a run of uppercase letters followed by a colon.
    """

    def extract_codes(field: str) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(field, F.lit("(?<![A-Z])([A-Z]++):"), 1)
        )

    # Add a sentinel entry to every row. Its count is the row count, the denominator of the shares.
    sentinel_index = len(CODED_FIELDS)
    code_lists = F.posexplode(
        F.array(*map(extract_codes, CODED_FIELDS), F.lit([""]))
    ).alias("place", "codes")
    with_codes = rows.withColumn("day", to_day("obs_time")).select(
        *LOCATION_COLUMNS, "day", code_lists
    )
    counts = aggregate_by_month(
        with_codes.withColumn("code", F.explode("codes")),
        [*LOCATION_COLUMNS, "place", "code"],
        F.count("*").alias("n"),
        time="day",
    )
    n_rows = F.max("n").over(Window.partitionBy(*LOCATION_COLUMNS, "month"))
    field = F.get(F.lit(list(CODED_FIELDS)), "place").alias("field")
    return (
        counts.withColumn("share", F.col("n") / n_rows)
        .filter(F.col("place") != sentinel_index)
        .select(*LOCATION_COLUMNS, "month", field, "code", "n", "share")
    )
