"""Run the analysis once per landing day and track completed days in a ledger."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import to_day
from skytally.layout import TEMPERATURE
from skytally.sources.archive_rows import archive_means
from skytally.storage.partitions import replace_partitions
from skytally.storage.snapshots import SnapshotTable, upsert_rows

LEDGER_SCHEMA = (
    "run_day date, n_archives long, n_unreadable long, n_members long, n_rows long, n_means long,"
    " lo double, hi double"
)

log = logging.getLogger(__name__)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the ledger, which has one row per completed day."""
    ledger = SnapshotTable(spark, f"{output}/ledger")
    if not ledger.version():
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return ledger.read().drop("arrivals")


def run_days(
    archives: DataFrame,
    output: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    days_per_pass: int = 31,
) -> DataFrame:
    """Analyze the pending days in an inclusive date range and return the ledger.

    ``archives`` has ``archive``, ``path`` and ``landed_at``. Monthly means are written to
    ``<output>/monthly_means``, partitioned by day. A late-arriving archive makes its day pending
    again. The backlog is processed in batches, each of which records its days in the ledger. If a
    batch fails, each of its days is retried once individually so that one failing day does not
    block the others. Errors from failed retries are raised together at the end.
    """
    spark = archives.sparkSession
    dated_archives = archives.select(
        "archive", "path", "landed_at", to_day("landed_at").alias("run_day")
    )
    if first_day is not None:
        dated_archives = dated_archives.filter(F.col("run_day") >= first_day)
    if last_day is not None:
        dated_archives = dated_archives.filter(F.col("run_day") <= last_day)

    def try_analyze_days(days: list[dt.date]) -> Exception | None:
        try:
            _analyze_days(
                dated_archives.filter(F.col("run_day").isin(*map(str, days))),
                output,
                days,
            )
        except Exception as error:
            log.warning("the run for %s to %s failed: %s", days[0], days[-1], error)
            return error
        return None

    backlog = _unfinished_days(dated_archives, output)
    errors = []
    for start in range(0, len(backlog), days_per_pass):
        days = backlog[start : start + days_per_pass]
        if try_analyze_days(days) is not None:
            errors += [
                error for day in days if (error := try_analyze_days([day])) is not None
            ]
    if errors:
        raise ExceptionGroup("some days failed twice and are not in the ledger", errors)
    return read_ledger(spark, output)


def _summarize_arrivals(archives: DataFrame) -> DataFrame:
    """Summarize each day's archives for change detection."""
    summary = F.struct(
        F.count("*").alias("n"),
        F.max("landed_at").alias("last"),
        F.bit_xor(F.xxhash64("archive", "landed_at")).alias("digest"),
    )
    return archives.groupBy("run_day").agg(summary.alias("arrivals"))


def _unfinished_days(archives: DataFrame, output: str) -> list[dt.date]:
    days, ledger = _summarize_arrivals(archives), SnapshotTable(
        archives.sparkSession, f"{output}/ledger"
    )
    if ledger.version():
        recorded_arrivals = ledger.read().selectExpr("run_day", "arrivals AS entered")
        # Keep a day's results if archives were only deleted, e.g. by a cleanup.
        only_deletions = "arrivals.n < entered.n AND arrivals.last <= entered.last"
        days = days.join(recorded_arrivals, "run_day", "left")
        days = days.filter(
            f"entered IS NULL OR (arrivals != entered AND NOT ({only_deletions}))"
        )
    return sorted(row.run_day for row in days.select("run_day").collect())


def _analyze_days(archives: DataFrame, output: str, days: Sequence[dt.date]) -> None:
    parsed = archive_means(archives, [TEMPERATURE], ["run_day", "archive"])
    means = parsed.rows.withColumnRenamed(TEMPERATURE, "temperature")
    replace_partitions(
        means.hint("rebalance", "run_day"), f"{output}/monthly_means", "run_day", days
    )

    input_stats = parsed.catalog.groupBy("run_day").agg(
        F.count_distinct("archive").alias("n_archives"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
        F.count_if("usable").alias("n_members"),
    )
    output_stats = means.groupBy("run_day").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_means"),
        F.min("temperature").alias("lo"),
        F.max("temperature").alias("hi"),
    )
    entries = input_stats.join(output_stats, "run_day", "left").fillna(
        0, ["n_rows", "n_means"]
    )
    SnapshotTable(archives.sparkSession, f"{output}/ledger").merge(
        entries.join(_summarize_arrivals(archives), "run_day"),
        F.unix_date("run_day"),
        lambda existing, changes: upsert_rows(existing, changes, ["run_day"]),
    )
