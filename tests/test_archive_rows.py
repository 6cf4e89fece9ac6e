"""Tests for single-pass archive validation and parsing. All corrupt data is synthetic."""

import os
import uuid
import zipfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skytally.layout import TEMPERATURE
from skytally.plans import acquisition, yearly_maps
from skytally.sources import archive_rows, archives, servers
from skytally.sources.blobs import list_files
from tests.compare import assert_same_rows
from tests.samples import (
    HOST,
    make_response,
    make_csv,
    create_df,
    page,
    make_observation,
    write_files,
    make_zip,
)

SAMPLE_CSV = make_csv(*[make_observation("2023-01-01T00:00:00", 10)] * 3, '"cut off')
ENTRIES = [
    ("a.csv", b"older"),
    *[(f"{stem}.csv", SAMPLE_CSV) for stem in "abc"],
    ("d.csv", b"<html>"),
]
VALID_ZIP = make_zip(*ENTRIES, ("notes.txt", b"the last entry"))
CORRUPT_ZIP = VALID_ZIP.replace(b"the last entry", b"the lost entry")


@pytest.fixture(params=["held back", "left early", "in slices", "member by blocks"])
def any_size(request, monkeypatch):
    if request.param != "held back":
        monkeypatch.setattr(archives, "SLICE_BYTES", len(SAMPLE_CSV) + 10)
    if request.param in ("in slices", "member by blocks"):
        monkeypatch.setattr(archive_rows, "UNSLICED_BYTES", 0)
    if request.param == "member by blocks":
        monkeypatch.setattr(archives, "SLICE_BYTES", 100)
        monkeypatch.setattr(archives, "CHUNK_BYTES", 100)


@pytest.fixture
def inflated(tmp_path_factory, monkeypatch):
    """Return a function that lists the names of the ZIP entries opened so far across all tasks."""
    log_dir = str(tmp_path_factory.mktemp("opened"))

    class LoggingZipFile(zipfile.ZipFile):
        def open(self, entry, mode="r"):
            if mode == "r":
                open(
                    f"{log_dir}/{uuid.uuid4().hex}{getattr(entry, 'filename', entry)}",
                    "x",
                ).close()
            return super().open(entry, mode)

    passthrough_attrs = {
        "ZipInfo": zipfile.ZipInfo,
        "ZIP_DEFLATED": zipfile.ZIP_DEFLATED,
    }
    zipfile_spy = SimpleNamespace(ZipFile=LoggingZipFile, **passthrough_attrs)
    monkeypatch.setattr(archives, "zipfile", zipfile_spy)
    return lambda: sorted(name[32:] for name in os.listdir(log_dir))


def test_entries_are_decompressed_once_and_corrupt_last_entry_invalidates_archive(
    spark, tmp_path, any_size, inflated
):
    contents = {
        "sound.zip": VALID_ZIP,
        "spoilt.zip": CORRUPT_ZIP,
        "cut.zip": VALID_ZIP[:-30],
    }
    listing = list_files(spark, [write_files(tmp_path, contents)], ".zip")
    with archive_rows.staged_rows(listing, [TEMPERATURE], ["name"]) as result:
        assert_same_rows(result.rows.select("name"), [("sound.zip",)] * 12)
        assert_same_rows(
            result.rejects.select("name", "member", "reason"),
            [("spoilt.zip", None, "unreadable"), ("cut.zip", None, "unreadable")]
            + [("sound.zip", "d.csv", "bad_header")]
            + [("sound.zip", f"{stem}.csv", "malformed") for stem in "abc"],
        )
    assert inflated() == sorted([*(name for name, _ in ENTRIES), "notes.txt"] * 2)

    result = archive_rows.archive_means(listing, [TEMPERATURE], ["name"])
    assert_same_rows(
        result.rows.select("name", "n_rows", TEMPERATURE), [("sound.zip", 9, 10.0)]
    )
    archive_statuses = result.catalog.filter("member IS NULL").select(
        "name", "readable"
    )
    assert_same_rows(
        archive_statuses, [(name, name == "sound.zip") for name in contents]
    )


@pytest.mark.parametrize("slice_bytes", [1 << 20, 1])
def test_unpacking_decompresses_once_and_drops_members_of_corrupt_archive(
    spark, tmp_path, monkeypatch, inflated, slice_bytes
):
    monkeypatch.setattr(archives, "SLICE_BYTES", slice_bytes)
    rows = [
        {"archive_id": n, "content": content}
        for n, content in enumerate([VALID_ZIP, CORRUPT_ZIP])
    ]
    members = acquisition.unpack_to_table(
        create_df(spark, rows, "weather_archives"), str(tmp_path)
    )
    expected = [(0, True, *entry) for entry in dict(ENTRIES).items()] + [
        (1, False, None, None)
    ]
    for df in (members, spark.read.parquet(str(tmp_path))):
        assert_same_rows(
            df.select("archive_id", "readable", "member", "content"), expected
        )
    assert len(inflated()) == 2 * (len(ENTRIES) + 1)


def test_yearly_maps_decompress_each_file_once_per_run(spark, tmp_path, inflated):
    folder_url = f"{HOST}/2023/"
    names = ["a.csv", "b.csv"]
    pages = create_df(spark, [page(1, folder_url, names)], "listing_pages")
    responses = create_df(
        spark,
        [make_response(folder_url + name, SAMPLE_CSV) for name in names],
        "station_files",
    )
    for n_runs in (1, 2):
        layer = yearly_maps.map_listed_files(
            pages, servers.make_replay_server(responses), str(tmp_path)
        )
        assert_same_rows(layer.select("n_files", "value"), [(2, 10.0)])
        assert sorted(
            entry_name.rpartition("_")[2] for entry_name in inflated()
        ) == sorted(names * n_runs)
        quarantined = spark.read.parquet(f"{tmp_path}/quarantine").select(
            "url", "reason"
        )
        assert_same_rows(
            quarantined, [(folder_url + name, "malformed") for name in names]
        )


def test_large_member_is_parsed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive_rows, "UNSLICED_BYTES", 0)
    monkeypatch.setattr(archives, "CHUNK_BYTES", 100)
    monkeypatch.setattr(archives, "SLICE_BYTES", 1000)
    content = make_zip(("large.csv", make_csv(*["the same line"] * 2000)))
    listing = list_files(spark, [write_files(tmp_path, {"a.zip": content})], ".zip")
    with archive_rows.staged_rows(listing, [], ["name"]) as result:
        rows_per_task = (
            result.rows.groupBy(F.input_file_name().alias("task")).count().collect()
        )
    assert (
        sum(row[1] for row in rows_per_task) == 2000
        and max(row[1] for row in rows_per_task) < 1000
    )


def test_skips_file_replaced_after_listing(spark, tmp_path):
    listing = list_files(
        spark, [write_files(tmp_path, {"a.zip": VALID_ZIP, "b.zip": VALID_ZIP})], ".zip"
    )
    write_files(tmp_path, {"a.zip": b"the next delivery"})
    result = archive_rows.archive_means(
        listing, [TEMPERATURE], ["name"], skip_changed=True
    )
    for df in (result.rows, result.catalog, result.rejects):
        assert {row.name for row in df.collect()} == {"b.zip"}
