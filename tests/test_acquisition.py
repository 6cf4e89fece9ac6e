"""Tests for listing, fetching and archiving files, including failures, retries and reruns."""

import struct
import zipfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skytally.plans import acquisition, daily_loop, sync, yearly_maps
from skytally.queries import acquisition as queries
from skytally.sources import archives, listings, servers
from skytally.sources.tables import read_table
from skytally.storage import files
from skytally.streaming.archives import analyze_arrivals
from tests import by_hand
from tests.compare import (
    assert_same_rows,
    count_jobs,
    collect_rows,
    count_rewritten_rows,
)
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

FOLDER_URL = f"{HOST}/2023/"
SAMPLE_CSV = make_csv(make_observation("2023-01-01T00:00:00", 10))


class ScriptedServer:
    """Fake server that records requests and replays one response batch per call, repeating the last."""

    def __init__(self, spark, *response_batches):
        self.tables = [
            create_df(spark, rows, "station_files") for rows in response_batches
        ]
        self.requests = []

    def __call__(self, urls):
        responses_df = self.tables[min(len(self.requests), len(self.tables) - 1)]
        self.requests.append(
            sorted(row.url.removeprefix(FOLDER_URL) for row in urls.collect())
        )
        return servers.make_replay_server(responses_df)(urls)


def read_zip_contents(folder) -> list[dict]:
    zip_files = map(zipfile.ZipFile, sorted(folder.glob("*.zip")))
    return [
        {name: archive.read(name) for name in archive.namelist()}
        for archive in zip_files
    ]


def test_parses_malformed_html_like_a_browser(spark):
    html = """<!-- <table><tr><td>hidden.csv</td></tr></table> --><TABLE border=1>
        <tr><th>Name<tr><th><hr><TR class=odd><TD><a title="a>b" href='x'> a&amp;.csv </a><td>noon
        <tr\n><td>\n<b>b</b>.csv</table><table><tr><td>later.csv</td></tr></table>"""
    entries = listings.parse_page_entries(
        create_df(spark, [page(1, FOLDER_URL, [], html=html)], "listing_pages")
    )
    assert_same_rows(
        entries.select("pos", "name", "stamp"),
        [(2, "a&amp;.csv", "noon"), (3, "b.csv", "")],
    )


def test_samples_ten_files_per_year(spark, tables):
    csv_files = [
        file
        for file in by_hand.table(tables, "station_files")
        if file["url"].endswith(".csv")
    ]
    files_by_year = by_hand.group_by(csv_files, lambda file: file["year"])
    sampled_rows = queries.sample_files(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in sampled_rows],
        [
            (year, n, len(files_by_year[year]))
            for year in files_by_year
            for n in range(10)
        ],
    )
    assert all(
        row.url in [file["url"] for file in files_by_year[row.year]]
        for row in sampled_rows
    )


def test_samples_ten_files_per_folder_and_archives_successful_downloads(spark, tables):
    responses_by_url = {
        row["url"]: row for row in by_hand.table(tables, "station_files")
    }
    listed_files = listings.listed_files(
        read_table(spark, tables, "listing_pages")
    ).filter("year = 2023")
    files_by_folder = by_hand.group_by(
        listed_files.collect(), lambda file: file.folder_url
    )
    sampled_rows = queries.acquire_archives(spark, tables).collect()
    assert_same_rows(
        [row[:4] for row in sampled_rows],
        [
            (url, n, folder_files[0].page_id, len(folder_files))
            for url, folder_files in files_by_folder.items()
            for n in range(10)
        ],
    )
    for row in sampled_rows:
        assert row.name in [file.name for file in files_by_folder[row.folder_url]]
        response = responses_by_url.get(row.folder_url + row.name, {"status": None})
        fetched = response["status"] == 200 and response["content"] is not None
        assert row[5:] == (
            response["status"],
            fetched,
            len(response["content"]) if fetched else None,
        )


def test_acquisition_computes_counts_during_writes(spark, awkward):
    assert (
        count_jobs(spark, lambda: queries.acquire_archives(spark, awkward).collect())
        <= 17
    )


def test_acquisition_retries_records_failures_and_overwrites_archive(spark, tmp_path):
    pages = [
        page(1, FOLDER_URL, ["a.csv", "b.csv", "c.csv"]),
        page(2, f"{HOST}/x/", [], status=503),
    ]
    pages = create_df(spark, pages, "listing_pages")
    initial_responses = [
        make_response(FOLDER_URL + "a.csv", SAMPLE_CSV),
        make_response(FOLDER_URL + "b.csv", b"busy", 503),
    ]
    server = ScriptedServer(
        spark, initial_responses, [make_response(FOLDER_URL + "b.csv", b"")]
    )
    acquisition.acquire_archives(pages, server, str(tmp_path), 2023, sample_size=60)
    assert server.requests == [["a.csv", "b.csv", "c.csv"], ["b.csv", "c.csv"]]
    assert read_zip_contents(tmp_path / "2023") == [{"a.csv": SAMPLE_CSV, "b.csv": b""}]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/failures"),
        [
            (f"{HOST}/x/", 503, "listing", 2023),
            (FOLDER_URL + "c.csv", None, "file", 2023),
        ],
    )
    acquisition.acquire_archives(pages, ScriptedServer(spark, []), str(tmp_path), 2023)
    assert read_zip_contents(tmp_path / "2023") == [{}]


def test_mirror_discards_error_responses_and_requests_only_missing_files(
    spark, tmp_path
):
    urls = spark.createDataFrame(
        [(FOLDER_URL + name,) for name in ("a", "b", "b")], "url string"
    )
    server = ScriptedServer(
        spark,
        [
            make_response(FOLDER_URL + "a", SAMPLE_CSV),
            make_response(FOLDER_URL + "b", b"gone", 404),
        ],
    )
    for _ in range(2):
        outcomes = acquisition.mirror_files(urls, server, str(tmp_path))
        assert_same_rows(
            outcomes.select("outcome", "status"), [("ok", 200), ("failed", 404)]
        )
    assert server.requests == [["a", "b"], ["b"], ["b"], ["b"]]
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        SAMPLE_CSV
    ]


def test_repacking_is_deterministic_and_moves_only_its_own_stale_archives(
    spark, tmp_path
):
    responses = [make_response(f"{FOLDER_URL}{n:02d}.csv", bytes(n)) for n in range(25)]
    write_files(tmp_path, {"other.zip": make_zip()})
    acquisition.pack_files(create_df(spark, responses, "station_files"), str(tmp_path))
    assert [len(members) for members in read_zip_contents(tmp_path)] == [10, 10, 5, 0]
    original_bytes = min(tmp_path.glob("*.zip")).read_bytes()
    acquisition.pack_files(
        create_df(spark, responses[:12], "station_files"), str(tmp_path)
    )
    assert [len(members) for members in read_zip_contents(tmp_path)] == [10, 2, 0]
    assert min(tmp_path.glob("*.zip")).read_bytes() == original_bytes
    assert len(list(tmp_path.glob("_stale/*/*.zip"))) == 1


def test_yearly_maps_fetch_only_for_missing_or_outdated_archives(spark, tmp_path):
    names = [f"{n}.csv" for n in range(8)]
    contents = [
        make_csv(make_observation("2023-01-01T00:00:00", n, at=(n, n)))
        for n in range(6)
    ] + [b"<html>"]
    responses = [
        make_response(FOLDER_URL + name, content)
        for name, content in zip(names, contents)
    ]

    def run_pipeline(last_modified, **options):
        pages = [
            page(1, FOLDER_URL, names, last_modified),
            page(2, f"{HOST}/2022/", names, year=2022),
        ]
        pages = create_df(spark, pages, "listing_pages")
        server = ScriptedServer(spark, responses)
        layer = yearly_maps.map_listed_files(
            pages, server, str(tmp_path), [2023], files_per_archive=2, **options
        )
        assert sorted(row.value for row in layer.collect()) == [0, 1, 2, 3, 4, 5]
        return server.requests[0]

    assert run_pipeline("monday") == names
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").first().url == FOLDER_URL + "6.csv"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/failed_requests").first().url
        == FOLDER_URL + "7.csv"
    )
    first_archive, second_archive, *_ = sorted(tmp_path.glob("archives/*.zip"))
    first_archive.unlink()
    second_archive.write_bytes(b"made-up damage")
    assert 0 < len(run_pipeline("monday")) < len(names)
    assert {"7.csv"} <= set(run_pipeline("monday", retry_failed=True)) < set(names)
    assert run_pipeline("tuesday") == names


def test_large_archive_is_read_in_place_in_slices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "IN_MEMORY_BYTES", 0)
    monkeypatch.setattr(archives, "CHUNK_BYTES", 100)
    csv_bytes = make_csv(*map(str, range(500)), end="\r\n")
    valid_zip = make_zip(*[(f"{n}.csv", csv_bytes) for n in range(4)])
    write_files(tmp_path, {"whole.zip": valid_zip, "headless.zip": valid_zip[9000:]})
    paths = spark.createDataFrame(
        [(str(path),) for path in tmp_path.iterdir()], "path string"
    )
    monkeypatch.setattr(archives, "SLICE_BYTES", 2 * len(csv_bytes))
    catalog = archives.catalog_archives(paths)
    assert_same_rows(
        catalog.select("readable", "slice"),
        [(False, None)] + [(True, 0), (True, 1)] * 2,
    )
    cells = archives.member_cells(catalog, []).select("STATION")
    assert_same_rows(cells, [(str(cell),) for cell in ("STATION", *range(500))] * 4)


def make_corrupt_archives() -> dict[str, bytes]:
    """Build one archive for each type of simulated corruption."""
    valid_zip = make_zip(("a.csv", SAMPLE_CSV), method=zipfile.ZIP_DEFLATED)
    central_dir_offset = valid_zip.index(b"PK\1\2")
    end_record_offset = valid_zip.index(b"PK\5\6")

    def patch_bytes(offset: int, replacement: bytes) -> bytes:
        return valid_zip[:offset] + replacement + valid_zip[offset + len(replacement) :]

    return {
        "method.zip": patch_bytes(
            central_dir_offset + 10, struct.pack("<H", zipfile.ZIP_BZIP2)
        ),
        "entry offset.zip": patch_bytes(
            central_dir_offset + 42, struct.pack("<I", 2**31)
        ),
        "directory offset.zip": patch_bytes(
            end_record_offset + 16, struct.pack("<I", 2**31)
        ),
        "data.zip": patch_bytes(100, b"\0" * 20),
        "cut.zip": valid_zip[:-30],
        "tiny.zip": b"PK",
    }


@pytest.mark.parametrize("in_memory_bytes", [0, 1 << 20])
def test_corrupt_archives_are_quarantined_regardless_of_size(
    spark, tmp_path, monkeypatch, in_memory_bytes
):
    monkeypatch.setattr(archives, "IN_MEMORY_BYTES", in_memory_bytes)
    landing_dir = write_files(
        tmp_path / "in",
        make_corrupt_archives() | {"a.zip": make_zip(("a.csv", SAMPLE_CSV))},
    )
    analyze_arrivals(spark, landing_dir, f"{tmp_path}/out").awaitTermination()
    rejects = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "archive", "reason"
    )
    assert_same_rows(
        rejects, [(name, "unreadable") for name in make_corrupt_archives()]
    )
    assert spark.read.parquet(f"{tmp_path}/out/monthly_means").count() == 1


def test_storage_error_is_not_treated_as_corruption(monkeypatch):
    def raise_io_error(*_):
        raise OSError("made-up failure")

    large_file = SimpleNamespace(
        size=lambda: 1 << 30, read_at=raise_io_error, close=lambda: None
    )
    monkeypatch.setattr(archives, "open_file", lambda path: large_file)
    with pytest.raises(archives.StorageError):
        archives._verified_members(archives.open_archive("large.zip"), digests=False)


def test_large_member_is_parsed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 100)
    monkeypatch.setattr(archives, "SLICE_BYTES", len(SAMPLE_CSV))
    csv_bytes = make_csv(*["the same line"] * 2000)
    write_files(
        tmp_path,
        {"a.zip": make_zip(("large.csv", csv_bytes), ("small.csv", SAMPLE_CSV))},
    )
    paths = spark.createDataFrame([(f"{tmp_path}/a.zip",)], "path string")
    lines = archives.member_cells(archives.catalog_archives(paths), [])
    rows_per_task = [
        row[1] for row in lines.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 2003 and max(rows_per_task) < 1000


def test_unpacking_preserves_member_bytes(spark, tmp_path):
    content = make_zip(
        ("a.csv", b"old"), ("../b.csv", b"outside"), ("a.csv", SAMPLE_CSV)
    )
    archives_df = create_df(
        spark, [{"archive_id": 1, "year": 2023, "content": content}], "weather_archives"
    )
    members = acquisition.unpack_to_table(archives_df, f"{tmp_path}/members")
    assert collect_rows(members.select("member", "content")) == [("a.csv", SAMPLE_CSV)]
    assert files.names(str(tmp_path)) == ["members"]


def test_unpacking_preserves_other_archives_from_same_year(spark, tmp_path):
    for archive_id, name in ((1, "a.csv"), (2, "b.csv"), (2, "c.csv")):
        row = {
            "archive_id": archive_id,
            "year": 2023,
            "content": make_zip((name, SAMPLE_CSV)),
        }
        acquisition.unpack_to_table(
            create_df(spark, [row], "weather_archives"), str(tmp_path)
        )
    stored_members = spark.read.parquet(str(tmp_path)).select("archive_id", "member")
    assert_same_rows(stored_members, [(1, "a.csv"), (2, "c.csv")])


def test_requests_are_batched_and_successes_are_not_retried(spark, monkeypatch):
    monkeypatch.setattr(servers, "REQUESTS_PER_WAVE", 4)
    server = ScriptedServer(
        spark, [make_response(f"{FOLDER_URL}{n}", SAMPLE_CSV) for n in range(10)]
    )
    urls = spark.range(10).select(F.concat(F.lit(FOLDER_URL), "id").alias("url"))
    assert servers.request_all(urls, server).filter("outcome = 'ok'").count() == 10
    assert len(server.requests) == 3 and sum(map(len, server.requests)) == 10


def test_recorded_responses_are_scanned_once_regardless_of_request_count(
    spark, monkeypatch
):
    monkeypatch.setattr(servers, "REQUESTS_PER_WAVE", 4)
    recorded_responses = create_df(
        spark,
        [make_response(f"{FOLDER_URL}{n}", SAMPLE_CSV) for n in range(10)],
        "station_files",
    )
    scans = []

    def record_scan(responses):
        scans.append(responses)
        return responses

    responses = servers.request_all(
        recorded_responses.select("url"),
        servers.make_replay_server(recorded_responses),
        record_scan,
    )
    assert responses.filter("outcome = 'ok'").count() == 10 and len(scans) == 1


def test_sync_is_incremental_and_retains_file_on_failed_refresh(spark, tmp_path):
    initial_responses = [
        make_response(FOLDER_URL + name, SAMPLE_CSV)
        for name in ("a.csv", "b.csv", "c.csv")
    ]
    updated_responses = [
        make_response(
            FOLDER_URL + "a.csv", make_csv(make_observation("2023-05-01T00:00:00", 70))
        )
    ]
    pages = [page(n, FOLDER_URL, ["a.csv", "b.csv", "c.csv"]) for n in (1, 2)]
    server = ScriptedServer(spark, initial_responses, [], updated_responses)
    sync.sync_files(create_df(spark, pages, "listing_pages"), server, str(tmp_path))
    pages.append(page(3, FOLDER_URL, ["a.csv", "b.csv"], "tomorrow"))
    synced_files = sync.sync_files(
        create_df(spark, pages, "listing_pages"), server, str(tmp_path)
    )
    assert server.requests == [
        ["a.csv", "b.csv", "c.csv"],
        [],
        ["a.csv", "b.csv"],
        ["b.csv"],
    ]
    assert_same_rows(
        synced_files.select("name", "state", "stamp", "n_requests", "means.month"),
        [
            ("a.csv", "held", "tomorrow", 2, ["2023-05"]),
            ("b.csv", "held", "today", 2, ["2023-01"]),
            ("c.csv", "removed", None, 1, None),
        ],
    )
    problems = spark.read.parquet(f"{tmp_path}/problems").select("name", "problem")
    assert collect_rows(problems) == [("b.csv", "absent")]


def test_changed_file_in_large_folder_rewrites_only_its_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skytally.storage.snapshots.PART_BYTES", 4_000)
    names = [f"{n}.csv" for n in range(3000)]
    server = ScriptedServer(
        spark, [make_response(FOLDER_URL + name, b"") for name in names]
    )
    pages = [page(1, FOLDER_URL, names), page(2, FOLDER_URL, names)]
    pages[1]["html"] = pages[1]["html"].replace("today", "tomorrow", 1)
    synced_files = sync.sync_files(
        create_df(spark, pages, "listing_pages"), server, str(tmp_path)
    )
    assert (
        server.requests[1:] == [["0.csv"]]
        and synced_files.filter("state = 'held'").count() == 3000
    )
    assert count_rewritten_rows(sync.file_table(spark, str(tmp_path))) < 750


@pytest.mark.parametrize("step", ["write_analysis", "move_files"])
def test_daily_loop_resumes_interrupted_run_before_starting_next(
    spark, tmp_path, monkeypatch, step
):
    def inject_failure(*_):
        raise RuntimeError("made-up failure")

    def run_pipeline():
        daily_loop.fetch_to_map(
            pages, server, f"{tmp_path}/in", f"{tmp_path}/out", 2023
        )

    pages = create_df(
        spark, [page(n, FOLDER_URL, [f"{n}.csv"]) for n in (1, 2)], "listing_pages"
    )
    contents = {n: make_csv(make_observation("2023-01-01T00:00:00", n)) for n in (1, 2)}
    server = ScriptedServer(
        spark,
        [
            make_response(f"{FOLDER_URL}{n}.csv", content)
            for n, content in contents.items()
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(daily_loop, step, inject_failure)
        run_pipeline()
    [pending_archive] = tmp_path.glob("in/*/weather.zip")
    run_pipeline()
    run_pipeline()
    assert server.requests == [["1.csv"], ["2.csv"]] and not pending_archive.exists()
    assert read_zip_contents(tmp_path / "out/retired") == [
        {f"{n}.csv": contents[n]} for n in (1, 2)
    ]
    points = spark.read.parquet(f"{tmp_path}/out/heatmap").select("page_id", "value")
    assert_same_rows(points, [(1, 1.0), (2, 2.0)])

    pending_archive.write_bytes(make_zip())
    pages = create_df(spark, [page(3, FOLDER_URL, ["1.csv"])], "listing_pages")
    with pytest.raises(FileExistsError):
        run_pipeline()
