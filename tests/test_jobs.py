"""Test batch job outputs, quarantined records, failure recovery and reruns."""

import datetime as dt

import pytest

from skytally.layout import COLUMNS, HOURLY_FIELDS, TEMPERATURE, WIND_SPEED
from skytally.plans import analysis, daily, exports, store
from skytally.queries import maps, steps
from skytally.sources.result_text import parse_averages
from skytally.sources.station_csv import scan_observations
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    HEADER_ROW,
    NOON,
    make_csv,
    create_df,
    make_observation,
    write_files,
    write_tables,
    make_zip,
)

DIRTY_CSV = make_csv(
    make_observation("2023-03-01T00:00:00", 60, 1),
    make_observation("2023-01-01T00:00:00", 10, 2),
    make_observation("2023-02-01T00:00:00", "45s", 3),
    HEADER_ROW,
    make_observation("someday", 5),
    '"cut off',
    "",
)


def make_clean_csv(temperature: int) -> bytes:
    return make_csv(make_observation("2023-01-01T00:00:00", temperature, 0))


def failing(*_, **__):
    raise RuntimeError("made-up failure")


def read_reject_reasons(spark, table_path) -> list[str]:
    return sorted(row.reason for row in spark.read.parquet(str(table_path)).collect())


def read_output_lines(output_dir) -> list[str]:
    return sorted(
        line
        for path in output_dir.glob("part-*")
        for line in path.read_text().splitlines()
    )


@pytest.fixture(params=["whole files", "large files split"])
def root(request, tmp_path, split_files_at):
    if request.param == "large files split":
        split_files_at(97)
    contents = {
        "2022/a.csv": make_clean_csv(22),
        "2023/a b+%41é.csv": DIRTY_CSV,
        "2023/no header +%41é.csv": DIRTY_CSV.split(b"\n", 1)[1],
        "2023/empty.csv": b"",
        "2023/notes.txt": DIRTY_CSV,
    }
    write_files(tmp_path / "in", contents)
    return tmp_path / "in"


def test_readings_export(spark, root, tmp_path):
    exports.export_readings(
        spark, str(root), str(tmp_path), patterns=["drybulb", "windspeed"]
    )
    assert read_output_lines(tmp_path / "readings/year=2023") == [
        "('40.5', '-74.0', [['10', '2'], ['45s', '3'], ['60', '1'], ['5', '']])"
    ]
    assert read_reject_reasons(spark, tmp_path / "readings_quarantine") == [
        "bad_header"
    ] * 2 + ["malformed"]


def test_averages_export_and_rerun_that_clears_one_year(spark, root, tmp_path):
    write_files(
        root,
        {
            "2023/q.csv": make_csv(
                make_observation("2023-01-01T00:00:00", 1, at=("4'0", "1"))
            )
        },
    )
    exports.export_averages(spark, str(root), str(tmp_path))
    assert read_output_lines(tmp_path / "averages/year=2023") == [
        "('40.5', '-74.0', [[10.0], [nan], [60.0]])"
    ]
    assert read_reject_reasons(spark, tmp_path / "averages_quarantine") == [
        *("bad_header", "bad_header", "bad_location", "bad_time", "malformed")
    ]
    rerun_root = write_files(tmp_path / "other", {"2023/a.csv": make_csv()})
    assert exports.export_averages(spark, rerun_root, str(tmp_path)).isEmpty()
    assert read_output_lines(tmp_path / "averages/year=2022") == [
        "('40.5', '-74.0', [[22.0]])"
    ]
    assert read_reject_reasons(spark, tmp_path / "averages_quarantine") == []


def test_strict_export_fails_on_invalid_date_only_in_valid_files(spark, root, tmp_path):
    with pytest.raises(Exception, match="DATE is not a time: someday"):
        exports.export_averages(spark, str(root), f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()
    write_files(root, {"2023/a b+%41é.csv": make_clean_csv(1)})
    assert (
        exports.export_averages(
            spark, str(root), f"{tmp_path}/out", strict=True
        ).count()
        == 2
    )


def test_malformed_averages_are_quarantined(spark, tmp_path):
    texts = ["('1', '2', [[3.0, 4.0]])", "('1', '2', [[3.", None]
    lines = [
        {"run_id": 1, "line_no": n, "line": text} for n, text in enumerate(texts, 1)
    ]
    for _ in range(2):
        exports.map_averages(create_df(spark, lines, "averages_lines"), str(tmp_path))
    layers_df = spark.read.parquet(f"{tmp_path}/layers").select(
        "run_id", "field", "points.value"
    )
    assert_same_rows(layers_df, [(1, TEMPERATURE, [3.0]), (1, WIND_SPEED, [4.0])])
    assert (
        read_reject_reasons(spark, tmp_path / "quarantined_lines") == ["malformed"] * 2
    )


def test_reloading_a_year_replaces_that_year_only(spark, root, tmp_path):
    stored_df = store.load_store(spark, str(root), str(tmp_path))
    assert set(HOURLY_FIELDS) < set(stored_df.columns) and stored_df.count() == 4
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("file", "reason"),
        [
            ("2023/a b+%41é.csv", "bad_time"),
            ("2023/a b+%41é.csv", "malformed"),
            ("2023/no header +%41é.csv", "bad_header"),
            ("2023/empty.csv", "bad_header"),
        ],
    )
    write_files(
        root, {"2022/a.csv": make_clean_csv(0), "2023/a b+%41é.csv": make_clean_csv(23)}
    )
    reloaded_df = store.load_store(spark, str(root), str(tmp_path), [2023])
    assert_same_rows(
        reloaded_df.select("year", TEMPERATURE), [(2022, 22.0), (2023, 23.0)]
    )


def test_all_columns_round_trip_through_csv_and_raw_store(spark, tmp_path):
    row = {name: f' 0{index}, "{name}"' for index, name in enumerate(COLUMNS)}
    root = write_files(
        tmp_path / "in", {"2022/a.csv": make_clean_csv(1), "2023/a.csv": make_csv(row)}
    )
    store.store_raw(scan_observations(spark, root), f"{tmp_path}/raw")
    # Corrupt the other year's partition to verify that its files are never opened.
    for path in tmp_path.glob("raw/year=2022/*.parquet"):
        path.write_bytes(b"not parquet")
    assert collect_rows(store.read_raw(spark, f"{tmp_path}/raw", [2023])) == [
        (*row.values(), 2023)
    ]


def test_analysis_outputs_are_replaced_per_archive_only_on_success(
    spark, tmp_path, monkeypatch
):
    def read_output(table_name, *columns):
        return analysis.read_analysis(spark, output_dir, table_name).select(
            "archive", *columns
        )

    output_dir = f"{tmp_path}/out"
    initial_archives = {
        "a.zip": make_zip(("1.csv", DIRTY_CSV), ("2.csv", b"<html>")),
        "b.zip": make_zip(("1.csv", make_clean_csv(7))),
        "c.zip": b"",
    }
    analysis.analyze_archives(
        spark, write_files(tmp_path / "1", initial_archives), output_dir
    )
    assert_same_rows(
        read_output("series", f"series.{TEMPERATURE}"),
        [("a.zip", [10.0, None, 60.0]), ("b.zip", [7.0])],
    )
    assert_same_rows(
        read_output("readings", "pos", TEMPERATURE),
        [
            ("a.zip", 0, "10"),
            ("a.zip", 1, "45s"),
            ("a.zip", 2, "60"),
            ("b.zip", 0, "7"),
        ],
    )
    assert_same_rows(
        read_output("quarantine", "reason"),
        [("a.zip", reason) for reason in ("bad_header", "bad_time", "malformed")]
        + [("c.zip", "unreadable")],
    )

    rerun_root = write_files(
        tmp_path / "2",
        {"a.zip": make_zip(), "c.zip": make_zip(("1.csv", make_clean_csv(9)))},
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(analysis.TableSet, "publish", failing)
        analysis.analyze_archives(spark, rerun_root, output_dir)
    assert_same_rows(read_output("heatmap", "value"), [("a.zip", 35.0), ("b.zip", 7.0)])
    analysis.analyze_archives(spark, rerun_root, output_dir, ["drybulb", "windspeed"])
    assert_same_rows(
        read_output("heatmap", "value"),
        [("b.zip", 7.0), ("c.zip", 9.0), ("c.zip", 0.0)],
    )
    assert_same_rows(
        read_output("readings", WIND_SPEED), [("b.zip", None), ("c.zip", "0")]
    )
    assert read_output("quarantine").isEmpty()
    parquet_df = spark.read.parquet(f"{output_dir}/heatmap").select("archive", "value")
    assert_same_rows(parquet_df, [("b.zip", 7.0), ("c.zip", 9.0), ("c.zip", 0.0)])

    monkeypatch.setattr(analysis, "staged_rows", failing)
    analysis.analyze_archives(spark, rerun_root, output_dir, ["drybulb", "windspeed"])


def test_daily_runs_isolate_failed_day_and_resume_without_reprocessing(spark, tmp_path):
    days = [NOON.date() + dt.timedelta(n) for n in (0, 1, 5)]
    archive_rows = [
        (n, f"{tmp_path}/{n}.zip", NOON + (day - days[0])) for n, day in enumerate(days)
    ]
    archives_df = spark.createDataFrame(
        archive_rows, "archive int, path string, landed_at timestamp_ntz"
    )
    output_dir = f"{tmp_path}/out"
    write_files(
        tmp_path, {f"{n}.zip": make_zip(("a.csv", make_clean_csv(n))) for n in (0, 2)}
    )

    assert daily.run_days(
        archives_df, output_dir, days[1] + dt.timedelta(1), days[2] - dt.timedelta(1)
    ).isEmpty()
    assert not list(tmp_path.glob("out/**/*.parquet"))
    with pytest.raises(ExceptionGroup) as exc_info:
        daily.run_days(archives_df, output_dir)
    assert len(exc_info.value.exceptions) == 1

    write_files(
        tmp_path,
        {f"{n}.zip": make_zip(("a.csv", make_clean_csv(1))) for n in (0, 1, 2)},
    )
    expected = [(day, 1, 0, 1, 1, 1, float(n), float(n)) for n, day in enumerate(days)]
    assert_same_rows(daily.run_days(archives_df, output_dir), expected)
    assert spark.read.parquet(f"{output_dir}/monthly_means").count() == 3


def test_daily_run_retries_after_transient_write_failure(spark, tmp_path, monkeypatch):
    write_files(tmp_path, {"a.zip": make_zip(("a.csv", make_clean_csv(1)))})
    archives_df = spark.createDataFrame(
        [("a", f"{tmp_path}/a.zip", NOON)],
        "archive string, path string, landed_at timestamp_ntz",
    )
    writers = iter([failing, daily.replace_partitions])
    monkeypatch.setattr(daily, "replace_partitions", lambda *args: next(writers)(*args))
    assert daily.run_days(archives_df, f"{tmp_path}/out").count() == 1


def test_day_is_reprocessed_for_late_archive_but_not_for_missing_archive(
    spark, tmp_path
):
    write_files(
        tmp_path, {f"{n}.zip": make_zip(("a.csv", make_clean_csv(n))) for n in (1, 2)}
    )
    archive_rows = [
        (n, f"{tmp_path}/{n}.zip", NOON + dt.timedelta(hours=n)) for n in (1, 2)
    ]
    for subset, n_archives in (
        (archive_rows[:1], 1),
        (archive_rows, 2),
        (archive_rows[1:], 2),
    ):
        archives_df = spark.createDataFrame(
            subset, "archive int, path string, landed_at timestamp_ntz"
        )
        ledger_df = daily.run_days(archives_df, f"{tmp_path}/out")
        assert collect_rows(ledger_df.select("n_archives", "hi")) == [
            (n_archives, n_archives)
        ]


def test_interrupted_backfill_keeps_completed_passes(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    write_files(tmp_path, {"a.zip": make_zip(("a.csv", make_clean_csv(1)))})
    archive_rows = [(n, f"{tmp_path}/a.zip", NOON + dt.timedelta(n)) for n in range(3)]
    archives_df = spark.createDataFrame(
        archive_rows, "archive int, path string, landed_at timestamp_ntz"
    )
    writers = iter([daily.replace_partitions, interrupt])
    monkeypatch.setattr(daily, "replace_partitions", lambda *args: next(writers)(*args))
    with pytest.raises(KeyboardInterrupt):
        daily.run_days(archives_df, f"{tmp_path}/out", days_per_pass=2)
    assert daily.read_ledger(spark, f"{tmp_path}/out").count() == 2


@pytest.mark.parametrize("kind", ["long", "string"])
def test_mapping_a_run_replaces_that_run_only(spark, tmp_path, kind):
    def map_run(run_id, *texts):
        lines = [
            {"run_id": run_id, "line_no": n, "line": text}
            for n, text in enumerate(texts, 1)
        ]
        lines_df = create_df(spark, lines, "averages_lines")
        lines_df = lines_df.withColumn("run_id", lines_df["run_id"].cast(kind))
        return sorted(
            row.value for row in exports.map_averages(lines_df, str(tmp_path)).collect()
        )

    assert map_run(1, "('1', '2', [[3.0, 4.0]])", "junk") == [3, 4]
    assert map_run(2, "('1', '2', [[5.0, 6.0]])", "junk") == [5, 6]
    assert map_run(2, "('1', '2', [[7.0]])") == [7]
    layers_df = spark.read.parquet(f"{tmp_path}/layers").select("points.value")
    assert_same_rows(layers_df.selectExpr("value[0]"), [(3.0,), (4.0,), (7.0,)])
    assert read_reject_reasons(spark, tmp_path / "quarantined_lines") == ["malformed"]


def test_rerun_excludes_stale_frames_from_previous_color_scale(spark, tmp_path):
    rows = [
        make_observation("2023-01-01T00:00:00", 5),
        make_observation("2023-02-01T00:00:00", 90),
    ]
    for subset in (rows, rows[:1]):
        tables_dir = write_tables(tmp_path, observations=subset)
        frames_df = maps.monthly_heatmap_frames(spark, tables_dir, f"{tmp_path}/frames")
    assert collect_rows(frames_df.select("month", "hi")) == [("2023-01", 5.0)]


def test_sum_overflow_in_mean_does_not_drop_location(spark, tmp_path):
    rows = [make_observation("2023-01-01T00:00:00", "1e308")] * 2 + [
        make_observation("2023-02-01T00:00:00", 5)
    ]
    root = write_files(tmp_path / "in", {"2023/a.csv": make_csv(*rows)})
    averages_df, _ = parse_averages(
        exports.export_averages(spark, root, str(tmp_path)), strict=True
    )
    assert collect_rows(averages_df.select("months")) == [([[1e308], [5.0]],)]
    with pytest.raises(Exception, match="not an averages line: junk"):
        parse_averages(spark.createDataFrame([("junk",)], "line string"), strict=True)[
            0
        ].collect()


def test_write_results_quarantines_unserializable_locations(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        observations=[
            make_observation(NOON, 1),
            make_observation(NOON, 2, at=("4'", 1)),
        ],
    )
    assert steps.write_results(spark, tables_dir, f"{tmp_path}/out").count() == 1
    assert read_reject_reasons(spark, tmp_path / "out/quarantine") == ["bad_location"]


def test_scan_projects_only_requested_columns(spark, root):
    df = scan_observations(spark, str(root), [2022], [TEMPERATURE])
    assert collect_rows(df) == [
        (2022, "2022/a.csv", "A", "2023-01-01T00:00:00", "40.5", "-74.0", "22")
    ]
