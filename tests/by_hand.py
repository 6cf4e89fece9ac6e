"""Naive Python reference implementation of the file rules, for queries SQL cannot express."""

import datetime as dt
import io
import math
import re
import statistics
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq

from skytally.layout import COLUMNS, TEMPERATURE


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def mean(values: Iterable[float | None]) -> float | None:
    non_null = [value for value in values if value is not None]
    return statistics.fmean(non_null) if non_null else None


def number(cell: str | None) -> float | None:
    text = (cell or "").strip(" \t\n\v\f\r")
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if text.isascii() and "_" not in text and math.isfinite(value) else None
    )


def time(text: str | None) -> dt.datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)T(\d\d?):(\d\d?):(\d\d?)", text or "", re.ASCII
    )
    try:
        return dt.datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def cells(line: str | None) -> list[str | None] | None:
    if not line:
        return None
    raw_cells, quote_count, start = [], 0, 0
    for index, character in enumerate(line + ","):
        quote_count += character == '"'
        if character == "," and quote_count % 2 == 0:
            raw_cells.append(line[start:index])
            start = index + 1
    unquoted = [
        cell[1:-1] if cell[:1] == cell[-1:] == '"' else cell.replace('"', '" ')
        for cell in raw_cells
    ]
    if quote_count % 2 or any('"' in text.replace('""', "") for text in unquoted):
        return None
    return [text.replace('""', '"') or None for text in unquoted]


def parse_data_rows(content: bytes) -> list[dict] | None:
    """Parse a CSV file's data rows, or return None if it lacks the standard header."""
    header, *lines = map(
        cells, re.split("\r\n|\r|\n", content.decode("utf-8-sig", "replace"))
    )
    if header != list(COLUMNS):
        return None
    rows = [dict.fromkeys(COLUMNS) | dict(zip(COLUMNS, line)) for line in lines if line]
    return [row for row in rows if row["LATITUDE"] != "LATITUDE"]


def parse_timestamped_rows(content: bytes) -> list[dict] | None:
    rows = parse_data_rows(content)
    return rows and [row for row in rows if time(row["DATE"])]


def entries(content: bytes | None) -> list[tuple[str, bytes]] | None:
    """Return a ZIP archive's top-level CSV entries in order, or None if it is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            members = [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except zipfile.BadZipFile:
        return None
    return [
        (name, data)
        for name, data in members
        if name.endswith(".csv") and "/" not in name
    ]


def parse_valid_members(content: bytes | None) -> dict[str, list[dict]]:
    parsed = {
        name: parse_timestamped_rows(data) for name, data in entries(content) or []
    }
    return {name: rows for name, rows in parsed.items() if rows is not None}


def parse_archive_rows(content: bytes | None) -> list[dict]:
    return [row for rows in parse_valid_members(content).values() for row in rows]


def compute_monthly_means(
    rows: Iterable[dict], field: str = TEMPERATURE
) -> list[tuple]:
    """Return (lat, lon, month, row count, mean of ``field``) for each location and month."""
    monthly_groups = group_by(
        rows,
        lambda row: (row["LATITUDE"], row["LONGITUDE"], str(time(row["DATE"]))[:7]),
    )
    return [
        (*key, len(group), mean(number(row[field]) for row in group))
        for key, group in monthly_groups.items()
    ]


def value_range(values: Iterable[float | None]) -> tuple:
    non_null = [value for value in values if value is not None]
    return min(non_null, default=None), max(non_null, default=None)


def scale_to_color(value: float | None, lo: float, hi: float) -> tuple:
    if value is None:
        return None, None
    scaled = 0.0 if hi - lo < 1e-9 else (value - lo) / (hi - lo)
    return scaled, min(math.floor(256 * scaled + 1e-9), 255)
