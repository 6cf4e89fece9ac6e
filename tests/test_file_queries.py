"""Test the ZIP archive and raw file queries against a pure-Python reference implementation."""

import hashlib

import pytest

from skytally.layout import TEMPERATURE, WIND_SPEED
from skytally.queries import acquisition, incremental, ingest, jobs, steps, streams
from skytally.sources.listings import extract_station_files
from skytally.sources.tables import read_table
from tests import by_hand
from tests.compare import assert_same_rows


def test_unpack_archives(spark, tables):
    expected = []
    for archive in by_hand.table(tables, "weather_archives"):
        entries = by_hand.entries(archive["content"])
        if not entries:
            expected.append(
                (archive["archive_id"], None, entries is not None, *[None] * 4)
            )
        for name, data in dict(entries or []).items():
            n_copies = sum(entry_name == name for entry_name, _ in entries)
            digest = hashlib.sha256(data).hexdigest()
            is_valid = by_hand.parse_timestamped_rows(data) is not None
            expected.append(
                (
                    archive["archive_id"],
                    name,
                    True,
                    n_copies,
                    len(data),
                    digest,
                    is_valid,
                )
            )
    assert_same_rows(acquisition.unpack_archives(spark, tables), expected)


def test_analyze_archives(spark, tables):
    expected = []
    for archive in by_hand.table(tables, "weather_archives"):
        monthly_means = by_hand.compute_monthly_means(
            by_hand.parse_archive_rows(archive["content"])
        )
        points = [
            (
                *location,
                sum(row[3] for row in months),
                len(months),
                by_hand.mean(row[4] for row in months),
            )
            for location, months in by_hand.group_by(
                monthly_means, lambda row: row[:2]
            ).items()
        ]
        scale = by_hand.value_range(point[4] for point in points)
        for point in points:
            x = by_hand.number(point[1])
            y = by_hand.number(point[0])
            color = by_hand.scale_to_color(point[4], *scale)
            expected.append((archive["archive_id"], *point, x, y, *scale, *color))
    assert_same_rows(jobs.analyze_archives(spark, tables), expected)


def test_daily_analysis_runs(spark, tables):
    expected = []
    archives = by_hand.table(tables, "weather_archives")
    for day, day_archives in by_hand.group_by(
        archives, lambda row: row["landed_at"].date()
    ).items():
        contents = [archive["content"] for archive in day_archives]
        means = [
            row
            for content in contents
            for row in by_hand.compute_monthly_means(
                by_hand.parse_archive_rows(content)
            )
        ]
        n_unreadable = sum(by_hand.entries(content) is None for content in contents)
        n_members = sum(
            len(by_hand.parse_valid_members(content)) for content in contents
        )
        counts = (
            len(day_archives),
            n_unreadable,
            n_members,
            sum(row[3] for row in means),
            len(means),
        )
        expected.append((day, *counts, *by_hand.value_range(row[4] for row in means)))
    assert_same_rows(jobs.daily_analysis_runs(spark, tables), expected)


def test_stream_archives(spark, tables):
    expected = [
        (archive["archive_id"], *month)
        for archive in by_hand.table(tables, "weather_archives")
        for month in by_hand.compute_monthly_means(
            by_hand.parse_archive_rows(archive["content"])
        )
    ]
    assert_same_rows(streams.stream_archives(spark, tables), expected)


def test_retire_inputs(spark, tables):
    expected = [
        (
            archive["archive_id"],
            "quarantined" if by_hand.entries(archive["content"]) is None else "retired",
            len(archive["content"] or b""),
            len(by_hand.parse_archive_rows(archive["content"])),
        )
        for archive in by_hand.table(tables, "weather_archives")
    ]
    assert_same_rows(streams.retire_inputs(spark, tables), expected)


def test_merge_redelivered_files(spark, tables):
    archives = by_hand.table(tables, "weather_archives")
    latest_versions = {
        (archive["year"], name): (archive["archive_id"], rows)
        for archive in sorted(
            archives, key=lambda row: (row["landed_at"], row["archive_id"])
        )
        for name, rows in by_hand.parse_valid_members(archive["content"]).items()
    }
    expected = [
        (*file_key, *month[:3], archive_id, *month[3:])
        for file_key, (archive_id, rows) in latest_versions.items()
        for month in by_hand.compute_monthly_means(rows)
    ]
    assert_same_rows(incremental.merge_redelivered_files(spark, tables), expected)


def test_load_observation_store(spark, tables):
    fields = [
        "DryBulbTemperature",
        "DewPointTemperature",
        "RelativeHumidity",
        "WindSpeed",
    ]
    expected = [
        (
            *(file["year"], file["url"], row["STATION"], by_hand.time(row["DATE"])),
            *(row[name] for name in ("LATITUDE", "LONGITUDE", "NAME", "REPORT_TYPE")),
            *(by_hand.number(row[f"Hourly{field}"]) for field in fields),
        )
        for file in by_hand.table(tables, "station_files")
        if file["status"] == 200 and file["content"] and file["url"].endswith(".csv")
        for row in by_hand.parse_timestamped_rows(file["content"]) or []
    ]
    assert_same_rows(ingest.load_observation_store(spark, tables), expected)


@pytest.mark.parametrize("as_large_files", [False, True])
def test_scan_observations(spark, tables, split_files_at, as_large_files):
    if as_large_files:
        split_files_at(1001)
    expected = [
        (file["year"], *row.values())
        for file in by_hand.table(tables, "station_files")
        if file["status"] == 200 and file["content"] and file["url"].endswith(".csv")
        for row in by_hand.parse_data_rows(file["content"]) or []
    ]
    assert_same_rows(steps.scan_observations(spark, tables), expected)


def expected_location_stats(rows, field=TEMPERATURE) -> dict:
    """Return the month count and the mean of the monthly means for each location."""
    by_location = by_hand.group_by(
        by_hand.compute_monthly_means(rows, field), lambda row: row[:2]
    )
    return {
        location: (len(months), by_hand.mean(row[4] for row in months))
        for location, months in by_location.items()
    }


def test_analyze_on_arrival(spark, tables):
    expected = []
    for archive in by_hand.table(tables, "weather_archives"):
        entries = by_hand.entries(archive["content"])
        timestamped_rows = by_hand.parse_archive_rows(archive["content"])
        state = "quarantined" if entries is None else "retired"
        rows = [
            row
            for data in dict(entries or []).values()
            for row in by_hand.parse_data_rows(data) or []
        ]
        readings = by_hand.group_by(
            rows, lambda row: (row["LATITUDE"], row["LONGITUDE"])
        )
        if not timestamped_rows:
            expected.append((archive["archive_id"], *[None] * 9, state))
        for field in (TEMPERATURE, WIND_SPEED):
            points = expected_location_stats(timestamped_rows, field)
            scale = by_hand.value_range(value for _, value in points.values())
            for location, (n_months, value) in points.items():
                _, color = by_hand.scale_to_color(value, *scale)
                metrics = len(readings[location]), n_months, value, *scale, color
                expected.append(
                    (archive["archive_id"], field, *location, *metrics, state)
                )
    assert_same_rows(streams.analyze_on_arrival(spark, tables), expected)


def fetched_files(tables) -> dict:
    responses = by_hand.table(tables, "station_files")
    return {row["url"]: row["content"] for row in responses if row["status"] == 200}


def timestamps_by_page(spark, tables) -> dict:
    listed_files = extract_station_files(
        read_table(spark, tables, "listing_pages")
    ).collect()
    files_by_page = by_hand.group_by(listed_files, lambda row: row.page_id)
    return {
        page_id: {row.name: row.stamp for row in files}
        for page_id, files in files_by_page.items()
    }


def test_sync_listed_files(spark, tables):
    contents = fetched_files(tables)
    timestamps = timestamps_by_page(spark, tables)
    pages = by_hand.table(tables, "listing_pages")
    valid_pages = [
        page for page in pages if page["status"] == 200 and page["html"] is not None
    ]
    valid_pages.sort(key=lambda page: (page["fetched_at"], page["page_id"]))
    expected = []
    for folder_url, pages in by_hand.group_by(
        valid_pages, lambda page: page["url"]
    ).items():
        synced, request_counts = {}, {}
        for page in pages:
            listed = timestamps.get(page["page_id"], {})
            synced = {
                name: timestamp for name, timestamp in synced.items() if name in listed
            }
            for name, timestamp in listed.items() - synced.items():
                request_counts[name] = request_counts.get(name, 0) + 1
                if contents.get(folder_url + name) is not None:
                    synced[name] = timestamp
        for name, count in request_counts.items():
            state = (
                "held" if name in synced else "failed" if name in listed else "removed"
            )
            rows = (
                by_hand.parse_timestamped_rows(contents[folder_url + name])
                if name in synced
                else []
            )
            means = [month[4] for month in by_hand.compute_monthly_means(rows or [])]
            expected.append(
                (folder_url, name, state, count, len(means), by_hand.mean(means))
            )
    assert_same_rows(incremental.sync_listed_files(spark, tables), expected)


def test_daily_fetch_to_map(spark, tables):
    contents = fetched_files(tables)
    timestamps = timestamps_by_page(spark, tables)
    pages = [
        page for page in by_hand.table(tables, "listing_pages") if page["year"] == 2023
    ]
    runs = by_hand.group_by(
        jobs.daily_fetch_to_map(spark, tables).collect(), lambda row: row.page_id
    )
    assert runs.keys() == {page["page_id"] for page in pages} & timestamps.keys()
    for page_id, samples in runs.items():
        assert sorted(sample.draw for sample in samples) == list(range(10))
        urls = {sample.folder_url + sample.name for sample in samples}
        rows = [
            row
            for url in urls
            for row in by_hand.parse_timestamped_rows(contents.get(url) or b"") or []
        ]
        points = expected_location_stats(rows)
        scale = by_hand.value_range(value for _, value in points.values())
        for sample in samples:
            assert sample.name in timestamps[page_id] and sample.n_listed == len(
                timestamps[page_id]
            )
            assert_same_rows([sample[5:]], [(len(rows), len(points), *scale)])
