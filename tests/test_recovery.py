"""Test recovery of quarantined files. All corruption in these tests is synthetic."""

import io
import re
import struct
import zipfile
import zlib

import pyarrow as pa

from skytally import cli
from skytally.layout import COLUMNS
from skytally.plans import recovery
from skytally.queries import jobs
from skytally.sources.archives import write_archives
from tests import by_hand
from tests.compare import assert_same_rows, collect_rows
from tests.samples import HEADER, make_csv, make_observation, write_files, make_zip

ROW = {name: f' {index}, "{name}"' for index, name in enumerate(COLUMNS)}
ROW |= {"DATE": "2023-1-5T1:2:3", "HourlyDryBulbTemperature": "40"}
INTACT_CSV = make_csv(ROW)
HEADERLESS_CSV = make_csv(ROW, make_observation("someday"), '"cut off').split(b"\n", 1)[
    1
]


def read_leading_entries(content):
    """Yield (name, data) for each complete leading ZIP entry, with data None if it is corrupt."""
    while content[:4] == b"PK\3\4" and len(content) >= 30:
        flags, method, _, checksum, size, _, *lengths = struct.unpack_from(
            "<HHIIIIHH", content, 6
        )
        start = 30 + sum(lengths)
        if flags & 8 or start + size > len(content):
            return
        data = content[start : start + size]
        try:
            data = zlib.decompress(data, -15) if method else data
        except zlib.error:
            checksum = None
        yield content[30 : 30 + lengths[0]].decode(), (
            data if zlib.crc32(data) == checksum else None
        )
        content = content[start + size :]


def expected_outcome(data):
    if data is None:
        return "corrupt", 0, None
    outcome, rows = "intact", by_hand.parse_timestamped_rows(data)
    if rows is None:
        text = data.decode("utf-8-sig", "replace")
        fields = by_hand.cells(re.split("[\r\n]", text)[0]) or []
        if (
            len(fields) != len(COLUMNS)
            or fields[2] == "LATITUDE"
            or not by_hand.time(fields[1])
        ):
            return "unrecognised", 0, None
        outcome, rows = "headerless", by_hand.parse_timestamped_rows(
            f"{HEADER}\n{text}".encode()
        )
    return (
        outcome,
        len(rows),
        by_hand.mean(month[4] for month in by_hand.compute_monthly_means(rows)),
    )


def test_recover_quarantined_files(spark, tables):
    expected = []
    for archive in by_hand.table(tables, "weather_archives"):
        entries = by_hand.entries(archive["content"])
        members = (
            read_leading_entries(archive["content"] or b"")
            if entries is None
            else entries
        )
        for name, data in dict(members).items():
            is_quarantined = entries is None or by_hand.parse_data_rows(data) is None
            if is_quarantined and name.endswith(".csv") and "/" not in name:
                expected.append((archive["archive_id"], name, *expected_outcome(data)))
    for file in by_hand.table(tables, "station_files"):
        if (
            file["status"] == 200
            and file["content"] is not None
            and file["url"].endswith(".csv")
        ):
            if by_hand.parse_data_rows(file["content"]) is None:
                expected.append((None, file["url"], *expected_outcome(file["content"])))
    assert_same_rows(jobs.recover_quarantined_files(spark, tables), expected)


def write_zip_with_options(sink, **options) -> None:
    with zipfile.ZipFile(sink, "w", zipfile.ZIP_DEFLATED) as archive:
        with archive.open("a.csv", "w", **options) as entry:
            entry.write(INTACT_CSV)


def test_recovery_writes_recovered_and_unrecoverable_records_and_overwrites_on_rerun(
    spark, tmp_path
):
    def read_output(table, *columns):
        return recovery.read_recovery(spark, f"{tmp_path}/out", table).select(*columns)

    write_zip_with_options(zip64_buffer := io.BytesIO(), force_zip64=True)
    write_zip_with_options(unseekable_buffer := pa.BufferOutputStream())
    duplicate_entries = ("a.csv", INTACT_CSV), ("a.csv", b"last")
    zip_bytes = make_zip(
        *duplicate_entries, ("b.csv", HEADERLESS_CSV), ("c.csv", INTACT_CSV)
    )
    originals = {
        "spoilt.zip": zip_bytes.replace(b"last", b"lost")[
            : zip_bytes.index(b"PK\1\2") - 1
        ],
        "sound.zip": make_zip(("a.csv", INTACT_CSV), ("b.csv", b"<html>")),
        "wide.zip": zip64_buffer.getvalue()[:-30],
        "unsized.zip": unseekable_buffer.getvalue().to_pybytes()[:-30],
        "loose.csv": b"\xef\xbb\xbf" + HEADERLESS_CSV.split(b"\n")[0],
        "empty.csv": b"",
    }
    folder = write_files(tmp_path / "in", originals)
    command = (
        f"recover --source {folder} --loose {folder} --output {tmp_path}/out".split()
    )
    for _ in range(2):
        cli.main(command)
    recovered = [("spoilt.zip", "b.csv"), ("wide.zip", "a.csv"), ("loose.csv", None)]
    assert_same_rows(
        read_output("observations", "*"), [(*key, *ROW.values()) for key in recovered]
    )
    assert (
        collect_rows(read_output("monthly_means", "month", "temperature"))
        == [("2023-01", 40.0)] * 3
    )
    assert_same_rows(
        read_output("lost", *recovery.FILE_KEYS, "reason"),
        [(f"{name}.zip", None, "unreadable") for name in ("spoilt", "wide", "unsized")]
        + [("spoilt.zip", "b.csv", reason) for reason in ("bad_time", "malformed")]
        + [("spoilt.zip", "a.csv", "corrupt"), ("sound.zip", "b.csv", "unrecognised")]
        + [("empty.csv", None, "unrecognised")],
    )
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "in").iterdir()
    } == originals

    write_files(tmp_path / "in", {"wide.zip": b""})
    cli.main(command)
    assert_same_rows(read_output("observations", *recovery.FILE_KEYS), recovered[::2])


def test_recovers_complete_members_from_truncated_archive(spark, tmp_path):
    members = [(f"{tmp_path}/packed.zip", f"{name}.csv", INTACT_CSV) for name in "abc"]
    write_archives(
        spark.createDataFrame(members, "path string, member string, content binary")
    )
    zip_bytes = (tmp_path / "packed.zip").read_bytes()
    assert list(read_leading_entries(zip_bytes)) == [member[1:] for member in members]

    folder = write_files(
        tmp_path / "in", {"cut.zip": zip_bytes[: zip_bytes.index(b"PK\1\2") - 1]}
    )
    recovery.recover_files(spark, folder, folder, f"{tmp_path}/out")
    assert_same_rows(
        recovery.recovery_report(spark, f"{tmp_path}/out"),
        [("cut.zip", name, "intact", 1, 40.0) for name in ("a.csv", "b.csv")],
    )
