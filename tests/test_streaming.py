"""Tests for streaming jobs under restarts, micro-batch replay and late-arriving data."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from skytally.queries import streams
from skytally.sources.tables import SCHEMAS
from skytally.storage import files
from skytally.storage.snapshots import SnapshotTable
from skytally.streaming import archives, observations
from skytally.streaming.deliveries import start_landing_stream
from skytally.streaming.feeds import make_file_stream_reader
from skytally.streaming.lines import ingest_lines
from tests.compare import assert_same_rows, count_rewritten_rows
from tests.samples import (
    NOON,
    make_arrow_table,
    make_csv,
    csv_line,
    create_df,
    make_observation,
    write_files,
    make_zip,
)


def day(offset: float) -> dt.datetime:
    return NOON + dt.timedelta(offset)


def delete_last_commit(output) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    last_commit = max(
        output.glob("_checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a source file and runs a job, replaying its last batch first."""
    (tmp_path / "feed").mkdir()

    def run_job(job, rows, *args, name="observations"):
        file_count = len(files.names(f"{tmp_path}/feed"))
        if file_count:
            delete_last_commit(tmp_path / "out")
        pq.write_table(
            make_arrow_table(name, rows), tmp_path / f"feed/{file_count}.parquet"
        )
        stream_df = make_file_stream_reader(spark, SCHEMAS[name], None).parquet(
            f"{tmp_path}/feed"
        )
        job(stream_df, f"{tmp_path}/out", *args).awaitTermination()
        return SnapshotTable(spark, f"{tmp_path}/out")

    return run_job


def test_late_rows_update_past_monthly_means(deliver):
    deliver(
        observations.track_monthly_means,
        [make_observation(day(0), 10), make_observation(day(400), 5)],
    )
    table = deliver(
        observations.track_monthly_means, [make_observation(day(1), 40)] * 2
    )
    means_df = table.read().select("month", "n_rows", "temperature")
    assert_same_rows(means_df, [("2024-01", 3, 30.0), ("2025-02", 1, 5.0)])


def test_backfilled_file_is_processed_once_regardless_of_mtime(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    for name, temperature, times in [
        ("new", 10, None),
        ("old", 40, (1, 1)),
        ("next", 70, None),
    ]:
        path = tmp_path / f"feed/{name}.parquet"
        pq.write_table(
            make_arrow_table("observations", [make_observation(day(0), temperature)]),
            path,
        )
        os.utime(path, times)
        stream_df = make_file_stream_reader(
            spark, SCHEMAS["observations"], None
        ).parquet(f"{tmp_path}/feed")
        observations.track_monthly_means(
            stream_df, f"{tmp_path}/out"
        ).awaitTermination()
    means_df = SnapshotTable(spark, f"{tmp_path}/out").read()
    assert_same_rows(means_df.select("n_rows", "temperature"), [(3, 40.0)])


def test_superseded_extreme_does_not_affect_color_scale(deliver):
    initial_rows = [
        make_observation(day(0), value, at=(n, n))
        for n, value in enumerate([0, 50, 100])
    ]
    assert deliver(observations.track_heatmap, initial_rows).read().first().hi == 100
    table = deliver(
        observations.track_heatmap, [make_observation(day(40), -50, at=(2, 2))]
    )
    colors_df = table.read().select("lat", "hi", "color_index")
    assert_same_rows(colors_df, [("0", 50.0, 0), ("1", 50.0, 255), ("2", 50.0, 128)])


def test_latest_conditions_update_only_on_correction_or_newer_observation(deliver):
    deliver(
        observations.track_latest_conditions,
        [make_observation(day(0), 9, station=station) for station in "AB"],
    )
    late_rows = [
        make_observation(day(-1), 1, received_at=day(5)),
        make_observation(day(0), 2, station="B", received_at=day(5)),
    ]
    table = deliver(observations.track_latest_conditions, late_rows)
    assert_same_rows(
        table.read().select("station", "temperature"), [("A", 9.0), ("B", 2.0)]
    )


def test_rows_for_closed_day_are_routed_to_late_output(spark, deliver, tmp_path):
    cutoff, late_path = day(2.5), f"{tmp_path}/late"
    first_batch = [
        make_observation(day(0), 10),
        make_observation(day(0), 99, received_at=cutoff),
    ]
    deliver(observations.track_closed_days, first_batch, late_path)
    second_batch = [
        make_observation(day(0), 20, received_at=cutoff - dt.timedelta(microseconds=1))
    ]
    days_df = deliver(observations.track_closed_days, second_batch, late_path).read()
    assert observations.get_final_daily_stats(
        days_df, as_of=cutoff - dt.timedelta(seconds=1)
    ).isEmpty()
    stats_df = observations.get_final_daily_stats(days_df, as_of=cutoff)
    assert_same_rows(stats_df, [("A", NOON.date(), 2, 1, 10.0, 20.0, 15.0)])
    assert_same_rows(spark.read.parquet(late_path).select("temperature"), [(99.0,)])


def test_late_observations_retract_and_split_outages(deliver):
    table = deliver(
        observations.track_presence, [make_observation(day(n)) for n in (0, 2, 9)]
    )
    assert observations.find_outages(table.read()).count() == 2
    table = deliver(
        observations.track_presence,
        [make_observation(day(1)), make_observation(day(5))],
    )
    assert_same_rows(
        observations.find_outages(table.read()),
        [("A", day(2), day(5), 3 * 86400), ("A", day(5), day(9), 4 * 86400)],
    )


def test_redelivered_lines_are_deduplicated(spark, deliver, tmp_path):
    lines = {
        1: csv_line(make_observation(day(0), 1)),
        2: '"cut off',
        3: csv_line(make_observation(day(0), 1)),
    }
    for line_numbers in ([1, 1, 2], [1, 2, 3]):
        rows = [{"file_id": 7, "line_no": n, "line": lines[n]} for n in line_numbers]
        deliver(ingest_lines, rows, name="csv_lines")
    observations_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/out/{table}")
        for table in ("observations", "quarantine")
    )
    assert_same_rows(observations_df.select("line_no"), [(1,), (3,)])
    assert_same_rows(
        quarantine_df.select("line", "reason"), [('"cut off', "malformed")]
    )


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    rows = [make_observation(day(n), n, file_year=2020 + n) for n in range(6)]
    create_df(spark, rows).write.partitionBy("file_year").parquet(
        f"{tmp_path}/observations.parquet"
    )
    means_df = streams.stream_monthly_means(spark, str(tmp_path))
    assert_same_rows(means_df.select("n_rows", "temperature"), [(6, 2.5)])
    assert all("/00000003-" in path for path in means_df.inputFiles())


def archive(temperature: int) -> bytes:
    return make_zip(
        ("a.csv", make_csv(make_observation(day(0), temperature))), ("b.csv", b"<html>")
    )


def test_archives_are_analyzed_once_regardless_of_mtime(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "in", {"a b.zip": archive(1), "empty.zip": b""}
    )
    archives.analyze_arrivals(spark, landing_dir, f"{tmp_path}/out").awaitTermination()
    delete_last_commit(tmp_path / "out")
    write_files(tmp_path / "in", {"c.zip": archive(2)})
    os.utime(tmp_path / "in/c.zip", (1, 1))
    query = archives.analyze_arrivals(
        spark, landing_dir, f"{tmp_path}/out", poll_seconds=0.1
    )
    query.processAllAvailable()
    query.stop()
    means_df = spark.read.parquet(f"{tmp_path}/out/monthly_means")
    assert_same_rows(
        means_df.select("archive", "temperature"), [("a b.zip", 1.0), ("c.zip", 2.0)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("archive", "reason"),
        [
            ("a b.zip", "bad_header"),
            ("c.zip", "bad_header"),
            ("empty.zip", "unreadable"),
        ],
    )


def test_restart_completes_interrupted_cleanup(spark, tmp_path, monkeypatch):
    contents = {
        "a.zip": archive(1),
        "b.zip": archive(2),
        "c.zip": b"junk",
        "notes.txt": b"",
    }
    folders = [f"{tmp_path}/{name}" for name in ("in", "out", "retired", "quarantined")]
    write_files(tmp_path / "in", contents)
    move_files = archives.move_files

    def fail_after_first_move(moves_df):
        move_files(moves_df.filter("archive = 'a.zip'"))
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(archives, "move_files", fail_after_first_move)
        archives.ingest_and_move(spark, *folders).awaitTermination()
    archives.ingest_and_move(spark, *folders).awaitTermination()
    write_files(tmp_path / "in", {"d.zip": b""})
    archives.ingest_and_move(spark, *folders).awaitTermination()

    landing_files, _, retired_files, quarantined_files = map(files.names, folders)
    assert (landing_files, retired_files, quarantined_files) == (
        ["notes.txt"],
        ["000000-a.zip", "000000-b.zip"],
        ["000000-c.zip", "000001-d.zip"],
    )
    observations_df = spark.read.parquet(f"{tmp_path}/out/observations")
    assert_same_rows(observations_df.select("archive"), [("a.zip",), ("b.zip",)])


def test_callback_can_delete_archives_after_rows_are_written(spark, tmp_path):
    def delete_archives(ingested_df):
        assert spark.read.parquet(f"{tmp_path}/out/observations").count() == 1
        for row in ingested_df.collect():
            os.unlink(row.path)

    landing_dir = write_files(tmp_path / "in", {"a.zip": archive(1), "b.zip": b"junk"})
    quarantine_dir = f"{tmp_path}/bad"
    archives.ingest_and_move(
        spark, landing_dir, f"{tmp_path}/out", delete_archives, quarantine_dir
    ).awaitTermination()
    assert (files.names(landing_dir), files.names(quarantine_dir)) == (
        [],
        ["000000-b.zip"],
    )


def test_empty_files_are_quarantined_as_corrupt(spark, tmp_path):
    write_files(tmp_path / "in", {"a.zip": b"", "b.zip": b""})
    folders = [f"{tmp_path}/{name}" for name in ("in", "out", "retired", "quarantined")]
    archives.ingest_and_move(spark, *folders, archives_per_batch=1).awaitTermination()
    assert sorted(name[7:] for name in files.names(folders[3])) == ["a.zip", "b.zip"]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2


def test_overwritten_archive_is_reanalyzed(spark, tmp_path):
    for temperature in (1, 2, None):
        landing_dir = write_files(
            tmp_path / "in", {"a.zip": archive(temperature)} if temperature else {}
        )
        archives.analyze_arrivals(
            spark, landing_dir, f"{tmp_path}/out"
        ).awaitTermination()
    means_df = spark.read.parquet(f"{tmp_path}/out/monthly_means")
    assert_same_rows(means_df.select("batch", "temperature"), [(0, 1.0), (1, 2.0)])


def test_archive_delivered_during_downtime_is_not_treated_as_replay(spark, tmp_path):
    output = tmp_path / "out"
    for temperature in (1, 1, 2):
        landing_dir = write_files(
            tmp_path / "in", {"weather.zip": archive(temperature)}
        )
        archives.analyze_and_move(spark, landing_dir, str(output)).awaitTermination()
        assert files.names(landing_dir) == []
        delete_last_commit(output)
    points_df = spark.read.parquet(f"{output}/heatmap").select("batch", "value")
    assert_same_rows(points_df, [(0, 1.0), (1, 1.0), (2, 2.0)])
    assert [
        spark.read.parquet(f"{output}/{table}").count()
        for table in ("readings", "series")
    ] == [3, 3]
    assert len(files.names(f"{output}/retired")) == 3


def test_landing_stream_emits_one_row_per_delivery_and_no_batch_when_idle(
    spark, tmp_path
):
    def record_batch(batch_df, batch_id):
        archives_by_batch[batch_id] = sorted(row.archive for row in batch_df.collect())

    archives_by_batch = {}
    landing_dir = write_files(tmp_path / "in", {f"{n}.zip": b"" for n in range(3)})
    for n in range(3):
        os.utime(tmp_path / f"in/{n}.zip", (9 - n, 9 - n))
    query = start_landing_stream(
        spark, landing_dir, f"{tmp_path}/out", record_batch, True, 2, poll_seconds=0.05
    )
    query.processAllAvailable()
    query.awaitTermination(0.5)
    query.stop()
    assert archives_by_batch == {0: ["1.zip", "2.zip"], 1: ["0.zip"]}
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [2, 1]
    assert files.names(f"{tmp_path}/out/_checkpoint/commits") == ["0", "1"]


def test_late_observation_rewrites_only_affected_station_partition(
    deliver, monkeypatch
):
    monkeypatch.setattr("skytally.storage.snapshots.PART_BYTES", 4_000)
    deliver(
        observations.track_presence,
        [make_observation(day(0), station=str(n)) for n in range(2000)],
    )
    table = deliver(
        observations.track_presence, [make_observation(day(5), station="7")]
    )
    assert observations.find_outages(table.read()).count() == 1
    assert table.read().count() == 2001 and count_rewritten_rows(table) < 500


def test_late_lines_rewrite_only_affected_deduplication_state(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("skytally.storage.snapshots.PART_BYTES", 1_000)
    for file_ids in (range(2000), [3, 5000]):
        rows = [{"file_id": n, "line_no": 1, "line": '"cut off'} for n in file_ids]
        deliver(ingest_lines, rows, name="csv_lines")
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2001
    assert (
        count_rewritten_rows(SnapshotTable(spark, f"{tmp_path}/out/seen_lines")) < 500
    )
