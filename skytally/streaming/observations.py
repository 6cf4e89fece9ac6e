"""Streaming tables built from raw observations. Read each with ``SnapshotTable(spark, output)``.

Small state (one row per station, or per location and month) is kept in Spark's state store and
the changed rows are upserted. State that grows daily is kept in the output table itself.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.sphere import parse_coordinates
from skytally.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_day,
    timestamp_to_seconds,
    extract_year,
)
from skytally.layout import LOCATION_COLUMNS, TEMPERATURE, WIND_SPEED
from skytally.operators.heatmaps import with_colors
from skytally.operators.means import (
    STANDARD_FIELDS,
    aggregate_by_day,
    aggregate_by_month,
    mean_columns,
)
from skytally.operators.readings import IDENTITY_COLUMNS, temperature_rows, timed_rows
from skytally.storage.partitions import write_batch
from skytally.storage.snapshots import (
    MergeFunction,
    SnapshotTable,
    hash_fraction,
    upsert_rows,
)
from skytally.streaming.feeds import STREAM, start

INPUT_COLUMNS = (*IDENTITY_COLUMNS, TEMPERATURE, WIND_SPEED, "received_at")
ALLOWED_LATENESS_HOURS = 72


def _start_merge_stream(
    updates_df: DataFrame,
    output: str,
    clustering_key: Column,
    merge_fn: MergeFunction,
    poll_seconds: float | None,
) -> StreamingQuery:
    table = SnapshotTable(updates_df.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, clustering_key, merge_fn)

    return start(updates_df, process_batch, output, poll_seconds)


def track_monthly_means(
    observations: DataFrame, output: str, poll_seconds: float | None = None
) -> StreamingQuery:
    """Maintain monthly mean temperature and wind speed per location, including late rows."""
    monthly_df = aggregate_by_month(
        timed_rows(observations, "received_at"),
        LOCATION_COLUMNS,
        F.count("*").alias("n_rows"),
        *mean_columns(STANDARD_FIELDS),
        F.max("received_at").alias("last_received_at"),
    )

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return upsert_rows(existing_df, updates_df, [*LOCATION_COLUMNS, "month"])

    clustering_key = extract_year("month") + hash_fraction(*LOCATION_COLUMNS)
    return _start_merge_stream(monthly_df, output, clustering_key, upsert, poll_seconds)


def track_heatmap(
    observations: DataFrame, output: str, poll_seconds: float | None = None
) -> StreamingQuery:
    """Maintain a temperature heatmap per year. Updated years are fully recolored and rewritten."""
    day = to_day("obs_time")
    mean_exprs = [
        f"avg(IF(month_in_year = {month}, temperature, NULL))" for month in range(1, 13)
    ]
    points_df = (
        timed_rows(observations)
        .withColumn("month_in_year", F.month(day))
        .groupBy(F.year(day).alias("year"), *LOCATION_COLUMNS)
        .agg(F.expr(f"array_compact(array({', '.join(mean_exprs)})) AS means"))
        .withColumn(
            "value",
            F.expr("try_divide(aggregate(means, 0D, (a, b) -> a + b), size(means))"),
        )
        .withColumns(parse_coordinates())
        .drop("means")
    )

    def upsert_and_recolor(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        merged_df = upsert_rows(
            existing_df.select(updates_df.columns),
            updates_df,
            ["year", *LOCATION_COLUMNS],
        )
        return with_colors(merged_df, ["year"])

    return _start_merge_stream(
        points_df, output, F.col("year"), upsert_and_recolor, poll_seconds
    )


def track_latest_conditions(
    observations: DataFrame, output: str, poll_seconds: float | None = None
) -> StreamingQuery:
    """Maintain the latest temperature reading for each station.

    A correction overwrites the stored reading; a row with an older observation time never does.
    """
    latest = F.max(
        F.struct("obs_time", "received_at", "temperature", *LOCATION_COLUMNS)
    )
    latest_df = (
        temperature_rows(observations, "received_at")
        .groupBy("station")
        .agg(latest.alias("latest"))
        .select("station", "latest.*")
    )

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return upsert_rows(existing_df, updates_df, ["station"])

    return _start_merge_stream(
        latest_df, output, hash_fraction("station"), upsert, poll_seconds
    )


def track_closed_days(
    observations: DataFrame,
    output: str,
    late_rows: str,
    open_hours: int = ALLOWED_LATENESS_HOURS,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain daily statistics per station that become final once the day closes.

    A day closes ``open_hours`` after it starts. Rows received at or after that cutoff are only
    counted and written to the ``late_rows`` table. Pass the output to `get_final_daily_stats`.
    """
    table = SnapshotTable(observations.sparkSession, output)
    cutoff = (
        F.floor(timestamp_to_seconds("obs_time") / SECONDS_PER_DAY) * SECONDS_PER_DAY
        + open_hours * SECONDS_PER_HOUR
    )
    flagged_df = timed_rows(observations, "received_at").withColumn(
        "late", timestamp_to_seconds("received_at") >= cutoff
    )

    def merge_daily_stats(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("n_on_time", "n_late", "n", "total")
        ]
        grouped = existing_df.unionByName(updates_df).groupBy("station", "day")
        return grouped.agg(
            *sums, F.min("low").alias("low"), F.max("high").alias("high")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df.filter("late").drop("late"), late_rows, batch_id)
        daily_df = aggregate_by_day(
            batch_df.withColumn("temperature", F.expr("IF(late, NULL, temperature)")),
            ["station"],
            F.count_if(~F.col("late")).alias("n_on_time"),
            F.count_if("late").alias("n_late"),
            F.count("temperature").alias("n"),
            F.sum("temperature").alias("total"),
            F.min("temperature").alias("low"),
            F.max("temperature").alias("high"),
        )
        table.merge(
            daily_df,
            F.unix_date("day") + hash_fraction("station"),
            merge_daily_stats,
            STREAM,
            batch_id,
        )

    return start(flagged_df, process_batch, output, poll_seconds)


def get_final_daily_stats(
    daily_df: DataFrame,
    as_of: dt.datetime | None = None,
    open_hours: int = ALLOWED_LATENESS_HOURS,
) -> DataFrame:
    """Return the `track_closed_days` statistics that are final at ``as_of``, or all by default."""
    if as_of is not None:
        daily_df = daily_df.filter(
            F.col("day") <= (as_of - dt.timedelta(hours=open_hours)).date()
        )
    return daily_df.withColumn("mean", F.try_divide("total", "n")).drop("total", "n")


def track_presence(
    observations: DataFrame,
    output: str,
    silence_hours: int = 24,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Sessionize each station's observations, splitting on gaps longer than ``silence_hours``.

    Late rows can merge or add sessions, which removes or splits the gaps `find_outages` reports.
    """
    table = SnapshotTable(observations.sparkSession, output)
    max_gap_seconds = silence_hours * SECONDS_PER_HOUR

    def merge_sessions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("station").orderBy("first_seen", "last_seen")
        previous_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            existing_df.select(updates_df.columns)
            .union(updates_df)
            .withColumn(
                "resumes",
                timestamp_to_seconds("first_seen") - timestamp_to_seconds(previous_end)
                > max_gap_seconds,
            )
            .withColumn("stretch", F.count_if("resumes").over(window))
            .groupBy("station", "stretch")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .select(
                *updates_df.columns,
                F.lead("first_seen").over(window).alias("next_seen"),
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # An outage cannot fit within one time bucket, so only its first and last timestamps matter.
        buckets_df = batch_df.groupBy(
            "station", F.floor(timestamp_to_seconds("obs_time") / max_gap_seconds)
        ).agg(
            F.min("obs_time").alias("first_seen"), F.max("obs_time").alias("last_seen")
        )
        sessions_df = buckets_df.select("station", "first_seen", "last_seen")
        table.merge(
            sessions_df, hash_fraction("station"), merge_sessions, STREAM, batch_id
        )

    activity_df = timed_rows(observations).select("station", "obs_time")
    return start(activity_df, process_batch, output, poll_seconds)


def find_outages(sessions_df: DataFrame) -> DataFrame:
    """Return the gaps between consecutive sessions from `track_presence`."""
    gap_seconds = (
        timestamp_to_seconds("next_seen") - timestamp_to_seconds("last_seen")
    ).alias("seconds")
    return sessions_df.dropna(subset="next_seen").select(
        "station", "last_seen", "next_seen", gap_seconds
    )
