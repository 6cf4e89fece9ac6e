"""Test incremental table updates with out-of-order, duplicate and incomplete batches."""

import datetime as dt

import pytest

from skytally.plans import incremental
from skytally.sources.archives import catalog_archives
from skytally.sources.landing import land_archives
from skytally.storage.snapshots import SnapshotTable
from tests.compare import assert_same_rows, count_rewritten_rows
from tests.samples import NOON, make_csv, create_df, make_observation, make_zip

LATER = NOON + dt.timedelta(1)


@pytest.fixture
def table(spark, tmp_path):
    return SnapshotTable(spark, f"{tmp_path}/table")


def test_merge_ignores_older_or_invalid_file_versions(spark, table, tmp_path):
    january, february = (
        make_observation(f"2023-0{month}-01T00:00:00", month) for month in (1, 2)
    )
    old_zip = make_zip(
        *[(name, make_csv(january)) for name in ("a.csv", "b.csv", "c.csv")]
    )
    new_zip = make_zip(
        ("a.csv", make_csv(february)), ("b.csv", make_csv()), ("c.csv", b"<html>")
    )
    versions = {1: (LATER, new_zip), 2: (NOON, old_zip)}
    for archive_id in (1, 2, 1):
        landed_at, content = versions[archive_id]
        row = {
            "archive_id": archive_id,
            "year": 2023,
            "landed_at": landed_at,
            "content": content,
        }
        landed_df = land_archives(
            create_df(spark, [row], "weather_archives"), f"{tmp_path}/landing"
        )
        incremental.merge_file_versions(catalog_archives(landed_df), table)
    assert_same_rows(
        incremental.read_file_means(table).select(
            "member", "month", "archive_id", "n_rows"
        ),
        [("a.csv", "2023-02", 1, 1), ("c.csv", "2023-01", 2, 1)],
    )


def test_upsert_keeps_correction_even_when_flagged_and_applied_first(
    spark, table, tmp_path
):
    original = make_observation("2023-01-05T01:00:00", 45, 3, REPORT_TYPE="FM-15")
    correction = make_observation(
        "2023-1-5T1:0:0", "45s", REPORT_TYPE="FM-15 ", received_at=LATER
    )
    batches = [[correction], [original, make_observation("someday")]]
    for batch_id in (0, 1, 1):
        incremental.upsert_reports(
            create_df(spark, batches[batch_id]), table, f"{tmp_path}/bad", batch_id
        )
    obs_time = dt.datetime(2023, 1, 5, 1)
    assert_same_rows(table.read(), [("A", obs_time, "FM-15", LATER, NOON, "45s", None)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad").select("date_text"), [("someday",)]
    )


def test_merge_delivery_is_idempotent(spark, table):
    first = [
        make_observation("2022-01-01T00:00:00", 1),
        make_observation("2023-01-01T00:00:00", 10),
    ]
    second = [make_observation("2023-01-02T00:00:00", 40)] * 2 + [
        make_observation("2023-02-01T00:00:00", "M")
    ]
    for name, rows in (
        ("first", first),
        ("second", second),
        ("second", second),
        ("first", first),
    ):
        incremental.merge_delivery(create_df(spark, rows), table, name)
    assert_same_rows(
        incremental.monthly_changes(table, since_version=1).drop("lat", "lon"),
        [
            ("2022-01", 1, 0, 1.0, 1.0, "unchanged"),
            ("2023-01", 1, 2, 10.0, 30.0, "updated"),
            ("2023-02", 0, 1, None, None, "inserted"),
        ],
    )


def test_daily_upsert_rewrites_small_fraction_of_table(spark, tmp_path):
    def upsert(table, indices, batch_id):
        rows = [
            make_observation(NOON + dt.timedelta(hours=n // 4), n, station=str(n % 4))
            for n in indices
        ]
        incremental.upsert_reports(
            create_df(spark, rows), table, f"{tmp_path}/bad", batch_id
        )

    upsert(SnapshotTable(spark, f"{tmp_path}/table", part_bytes=5_000), range(6000), 0)
    table = SnapshotTable(spark, f"{tmp_path}/table")
    upsert(table, range(5990, 6086), 1)
    assert table.part_bytes == 5_000
    assert table.read().count() == 6086 and count_rewritten_rows(table) < 600


def test_merging_one_redelivered_file_scans_and_rewrites_few_rows(
    spark, tmp_path, monkeypatch
):
    def ingest_archive(archive_id, file_ids):
        content = make_zip(
            *[
                (f"{n}.csv", make_csv(make_observation(NOON, archive_id)))
                for n in file_ids
            ]
        )
        row = {
            "archive_id": archive_id,
            "year": 2023,
            "landed_at": NOON,
            "content": content,
        }
        landed_df = land_archives(
            create_df(spark, [row], "weather_archives"), f"{tmp_path}/landing"
        )
        incremental.merge_file_versions(catalog_archives(landed_df), table)

    table = SnapshotTable(spark, f"{tmp_path}/table", part_bytes=1_000)
    ingest_archive(1, range(600))
    original_scan, scanned_dfs = table._scan, []
    monkeypatch.setattr(
        table,
        "_scan",
        lambda *args: scanned_dfs.append(original_scan(*args)) or scanned_dfs[-1],
    )
    ingest_archive(2, [7])
    assert (
        max(df.count() for df in scanned_dfs) < 150
        and count_rewritten_rows(table) < 150
    )
    assert_same_rows(
        table.read().groupBy("temperature").count(), [(1.0, 599), (2.0, 1)]
    )
