"""Tests that table sets stay at one consistent version when a rerun fails at any step."""

from itertools import count

import pytest
from pyarrow import fs

from skytally.plans import acquisition, analysis, exports
from skytally.storage import files, table_sets
from skytally.storage.table_sets import TableSet
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_csv, create_df, make_observation, write_files, make_zip

FAILURE_POINTS = ["amid the tables", "before the switch", "amid the tidying"]


class SimulatedFailure(Exception):
    """Injected error that simulates a job crash."""


def stop(patch, failure_point: str) -> None:
    add_partitions = table_sets.add_partitions
    move_folders = table_sets.move_folders
    call_counter = count()

    def fail_on_second_write(*args):
        if next(call_counter):
            raise SimulatedFailure
        add_partitions(*args)

    def fail_on_publish(*_):
        raise SimulatedFailure

    def fail_after_first_move(spark, targets):
        move_folders(spark, dict(list(targets.items())[:1]))
        raise SimulatedFailure

    failure_patches = [
        (table_sets, "add_partitions", fail_on_second_write),
        (TableSet, "publish", fail_on_publish),
        (table_sets, "move_folders", fail_after_first_move),
    ]
    patch.setattr(*failure_patches[FAILURE_POINTS.index(failure_point)])


def archive(temperature: int) -> bytes:
    rows = (
        make_observation("2023-01-01T00:00:00", temperature),
        f'"cut off {temperature}',
    )
    return make_zip(("a.csv", make_csv(*rows)))


def replace(spark, root, keys, **tables) -> TableSet:
    table_set = TableSet(spark, str(root), "key")
    schema = "key long, value string"
    table_dfs = {
        name: spark.createDataFrame(rows, schema) for name, rows in tables.items()
    }
    table_set.replace(
        spark.createDataFrame([(key,) for key in keys], "key long"), table_dfs
    )
    table_set.publish()
    return table_set


@pytest.mark.parametrize("when", FAILURE_POINTS)
def test_interrupted_analysis_preserves_all_archives(
    spark, tmp_path, monkeypatch, when
):
    def assert_archive_values(
        expected_a,
        expected_b,
        read_table=lambda table: analysis.read_analysis(spark, output, table),
    ):
        value_exprs = {
            "readings": "HourlyDryBulbTemperature",
            "series": "series[0].HourlyDryBulbTemperature",
            "heatmap": "value",
            "quarantine": "right(line, 1)",
        }
        for table, value_expr in value_exprs.items():
            actual_df = read_table(table).selectExpr("archive", f"int({value_expr})")
            assert_same_rows(actual_df, [("a.zip", expected_a), ("b.zip", expected_b)])

    output = f"{tmp_path}/out"
    landing_dir = write_files(
        tmp_path / "in", {"a.zip": archive(1), "b.zip": archive(2)}
    )
    analysis.analyze_archives(spark, landing_dir, output)
    write_files(tmp_path / "in", {"a.zip": archive(3)})
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        stop(patch, when)
        analysis.analyze_archives(spark, landing_dir, output)
    assert_archive_values(3 if when == FAILURE_POINTS[-1] else 1, 2)
    analysis.analyze_archives(spark, landing_dir, output)
    assert_archive_values(3, 2, lambda table: spark.read.parquet(f"{output}/{table}"))


def test_interrupted_map_job_preserves_other_runs(spark, tmp_path, monkeypatch):
    def run_job(values_by_run):
        lines = [
            {"run_id": run_id, "line_no": n, "line": text}
            for run_id, value in values_by_run.items()
            for n, text in enumerate([f"('1', '2', [[{value}]])", str(value)])
        ]
        exports.map_averages(create_df(spark, lines, "averages_lines"), str(tmp_path))

    run_job({1: 10, 2: 20})
    for failure_point in FAILURE_POINTS:
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            stop(patch, failure_point)
            run_job({1: 30})
        for table, value_expr in (
            ("layers", "points[0].value"),
            ("quarantined_lines", "line"),
        ):
            actual_df = exports.read_runs(spark, str(tmp_path), table).selectExpr(
                f"int({value_expr})"
            )
            assert_same_rows(
                actual_df, [(30 if failure_point == FAILURE_POINTS[-1] else 10,), (20,)]
            )


def test_interrupted_unpack_preserves_other_archives(spark, tmp_path, monkeypatch):
    def run_job(member_names):
        rows = [
            {"archive_id": n, "content": make_zip((name, b""))}
            for n, name in member_names.items()
        ]
        acquisition.unpack_to_table(
            create_df(spark, rows, "weather_archives"), str(tmp_path)
        )

    run_job({1: "old.csv", 2: "other.csv"})
    for failure_point in FAILURE_POINTS:
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            stop(patch, failure_point)
            run_job({1: "new.csv"})
        members_df = acquisition.read_members(spark, str(tmp_path)).select("member")
        expected_member = (
            "new.csv" if failure_point == FAILURE_POINTS[-1] else "old.csv"
        )
        assert_same_rows(members_df, [(expected_member,), ("other.csv",)])


def test_replace_changes_only_given_tables_and_key_partitions(spark, tmp_path):
    initial_rows = [(1, "a"), (2, "b"), (-1000, "far")]
    replace(spark, tmp_path, [1, 2, -1000], left=initial_rows, right=initial_rows)
    unaffected_files = list(tmp_path.glob("left/part=*new-3/*.parquet"))
    table_set = replace(spark, tmp_path, [1, 3], left=[(3, "c")])
    assert_same_rows(table_set.read("left"), [*initial_rows[1:], (3, "c")])
    assert_same_rows(table_set.read("right"), initial_rows)
    assert (
        collect_rows(table_set.read_new("left")) == [(3, "c")]
        and unaffected_files[0].exists()
    )

    table_set = replace(spark, tmp_path, [1, 2], left=[], right=[(2, "d")])
    assert_same_rows(table_set.read("left"), [initial_rows[2], (3, "c")])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/right").drop("part"),
        [initial_rows[2], (2, "d")],
    )
    assert spark.read.parquet(f"{tmp_path}/_replaced/right").count() == 2


def test_rejects_concurrent_writer_and_unmanaged_folder(spark, tmp_path):
    stale_writer = TableSet(spark, str(tmp_path), "key")
    replace(spark, tmp_path, [1], left=[(1, "a")])
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.publish()
    write_files(tmp_path, {"right/notes.txt": b""})
    with pytest.raises(FileExistsError):
        replace(spark, tmp_path, [1], right=[])


def test_move_folder_moves_files_individually_on_object_store(tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(files._remote_roots, "s3://bucket/", (store, "bucket"))
    write_files(tmp_path, {"bucket/old/a": b"1", "bucket/old/deep/b": b"2"})
    for _ in range(2):
        files.move_folder("s3a://bucket/old", "s3a://bucket/new")
    actual_paths = sorted(
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("*")
        if path.is_file()
    )
    assert actual_paths == ["bucket/new/a", "bucket/new/deep/b"]
