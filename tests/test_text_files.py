"""Tests for scanning station files, numbering stored lines and writing lines in chunks."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytally.layout import TEMPERATURE
from skytally.sources.result_text import read_numbered_lines
from skytally.sources.station_csv import scan_observations
from skytally.storage import files, text_sink
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_csv, make_observation, write_files


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_downstream_year_filter_prunes_other_years(spark, tmp_path, capsys):
    years = 2021, 2022, 2023
    contents = {
        f"{year}/a.csv": make_csv(make_observation(f"{year}-01-01T00:00:00", year))
        for year in years
    }
    observations_df = scan_observations(spark, write_files(tmp_path, contents))
    unfiltered_plan = capture_plan(observations_df, capsys)
    assert (
        unfiltered_plan.count("FileScan text")
        == unfiltered_plan.count("ArrowEvalPython")
        == 3
    )

    filtered_df = (
        observations_df.filter("file_year > 2021")
        .filter("file_year < 2023")
        .select(TEMPERATURE)
    )
    plan = capture_plan(filtered_df, capsys)
    assert (
        plan.count("FileScan text") == plan.count("split(") == 1
        and "Exchange" not in plan
    )
    for year in (2021, 2023):
        (tmp_path / f"{year}/a.csv").unlink()
    assert collect_rows(filtered_df) == [("2022",)]


def test_missing_year_folder_returns_no_rows(spark, tmp_path):
    assert scan_observations(spark, str(tmp_path), [2023]).collect() == []


def test_lines_are_numbered_in_file_order_without_a_sort(
    spark, tmp_path, split_files_at, capsys
):
    lines = [f"line {n}" * (n % 7 > 0) for n in range(300, 0, -1)]
    shards = {"one/a": lines[:200], "one/b": lines[200:], "two/a": lines[:3]}
    contents = {
        name: "".join(f"{line}\r\n" for line in shard).encode()
        for name, shard in shards.items()
    }
    split_files_at(100)
    numbered_df = read_numbered_lines(spark, write_files(tmp_path, contents))
    runs = {"one": lines, "two": lines[:3]}
    assert_same_rows(
        numbered_df,
        [
            (run, *numbered_line)
            for run in runs
            for numbered_line in enumerate(runs[run], 1)
        ],
    )
    assert "Sort" not in capture_plan(numbered_df, capsys)


def test_writer_does_not_buffer_entire_line(tmp_path):
    def generate_batches():
        for _ in range(64):
            memory_samples.append(
                pa.total_allocated_bytes() + tracemalloc.get_traced_memory()[0]
            )
            yield pa.record_batch(
                {"label": ["2023"] * 16, "text": [b"x" * (1 << 16)] * 16}
            )

    memory_samples = []
    tracemalloc.start()
    [path] = text_sink.write_shards(
        generate_batches(), f"file://{tmp_path}/year=", "part-0"
    )
    tracemalloc.stop()
    assert (
        files.total_size(path) == 64 << 20
        and max(memory_samples) - memory_samples[0] < 8 << 20
    )


def test_write_lines_concatenates_chunks_and_preserves_output_on_failure(
    spark, as_on_a_cluster, tmp_path
):
    def read_lines():
        shards = tmp_path.glob("year=*/part-*")
        return sorted(
            (shard.parent.name, line) for shard in shards for line in shard.open()
        )

    chunks_df = spark.range(600).selectExpr(
        "id % 2 year",
        "id % 3 key",
        "id div 6 piece",
        "id || IF(id < 594, ' ', '\\n') text",
    )
    text_sink.write_lines(chunks_df.repartition(5), str(tmp_path), "year", ["key"])
    expected = [
        (f"year={n % 2}", " ".join(map(str, range(n, 600, 6))) + "\n") for n in range(6)
    ]
    assert read_lines() == sorted(expected)

    error_expr = F.raise_error(F.concat(F.lit("made-up failure "), "text")).cast(
        "string"
    )
    with pytest.raises(Exception, match="made-up failure"):
        text_sink.write_lines(
            chunks_df.withColumn("text", error_expr), str(tmp_path), "year", ["key"]
        )
    assert read_lines() == sorted(expected)
    text_sink.write_lines(
        chunks_df.limit(0), str(tmp_path), "year", ["key"], covered=[1]
    )
    assert read_lines() == sorted(expected)[:3]


@pytest.mark.parametrize("moves_made", [0, 1, 2, 3])
def test_next_write_completes_interrupted_overwrite(
    spark, tmp_path, monkeypatch, moves_made
):
    def write_years(text, first_year, last_year):
        years_df = spark.range(first_year, last_year + 1, 1, 1)
        chunks_df = years_df.selectExpr("id year", "0 key", "0 piece", f"'{text}' text")
        text_sink.write_lines(chunks_df, str(tmp_path), "year", ["key"])

    def move_until_interrupted(spark, targets):
        for source, target in targets.items():
            if len(moved_sources) == moves_made:
                raise InterruptedError("made-up stop")
            files.move_folder(source, target)
            moved_sources.append(source)

    moved_sources = []
    write_years("old", 1, 3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(text_sink, "move_folders", move_until_interrupted)
        write_years("new", 1, 2)
    write_years("other", 4, 4)
    text_by_partition = {
        shard.parent.name: shard.read_text() for shard in tmp_path.glob("year=*/part-*")
    }
    assert text_by_partition == {
        "year=1": "new",
        "year=2": "new",
        "year=3": "old",
        "year=4": "other",
    }
