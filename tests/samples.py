"""Builders for small test inputs. All stations, URLs and corrupt data are synthetic."""

import datetime as dt
import io
import random
import zipfile
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skytally.layout import COLUMNS, HOURLY_FIELDS, TEMPERATURE, WIND_SPEED
from skytally.sources.tables import SCHEMAS

NOON = dt.datetime(2024, 1, 1, 12)
HOST = "https://stations.example"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "observations"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_observation(
    time, temperature=None, wind=None, at=("40.5", "-74.0"), station="A", **overrides
) -> dict:
    """Build a raw observation, with timestamps and numbers formatted as in a station file."""
    return {
        "STATION": station,
        "DATE": time.isoformat() if isinstance(time, dt.datetime) else time,
        "LATITUDE": _str_or_none(at[0]),
        "LONGITUDE": _str_or_none(at[1]),
        TEMPERATURE: _str_or_none(temperature),
        WIND_SPEED: _str_or_none(wind),
        "file_year": 2023,
        "received_at": NOON,
        **overrides,
    }


def _str_or_none(value: object) -> str | None:
    return None if value is None else str(value)


def csv_line(row: dict) -> str:
    return ",".join(
        '"' + (row.get(name) or "").replace('"', '""') + '"' for name in COLUMNS
    )


HEADER_ROW = make_observation("DATE") | {name: name for name in COLUMNS}
HEADER = csv_line(HEADER_ROW)


def make_csv(*rows: dict | str, header: str = HEADER, end: str = "\n") -> bytes:
    lines = [header, *(row if isinstance(row, str) else csv_line(row) for row in rows)]
    return (end.join(lines) + end).encode()


def make_zip(*entries: tuple[str, bytes], method: int = zipfile.ZIP_STORED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def page(
    page_id: int,
    url: str,
    file_names: Iterable[str],
    last_modified: str = "today",
    **overrides,
) -> dict:
    rows = "".join(
        f'<tr><td><a href="x">{name}</a></td><td>{last_modified}</td></tr>\n'
        for name in file_names
    )
    html = f"<html><table><tr><th>Name</th></tr><tr><th><hr></th></tr>{rows}</table></html>"
    defaults = {"year": 2023, "fetched_at": NOON, "status": 200, "html": html}
    return {"page_id": page_id, "url": url, **defaults, **overrides}


def make_response(
    url: str, content: bytes | None, status: int | None = 200, year: int = 2023
) -> dict:
    return {"url": url, "year": year, "status": status, "content": content}


EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        "M",
        "T",
        " T\t",
        "*",
        "VRB",
        "45s",
        " 7s ",
        "45S",
        "45 s",
        "45d",
        "2.50V",
    ),
    *(
        "NaN",
        "inf",
        "1e999",
        "1e999s",
        "1e",
        "0x1p3",
        "1_000",
        "4,5",
        "−4",
        "４５",
        "\xa045",
        "-",
    ),
    *(
        "-0",
        "+5",
        "5.",
        ".5",
        "1e2",
        "1E-1",
        "\t45 ",
        "it's",
        "a\\b",
        'say "x"',
        "['",
        "0",
        "360",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2023-02-30T00:00:00",
        "2023-01-01",
        "2023-01-01 00:00:00",
        "2023-01-01T24:00:00",
    ),
    *(
        "2023-01-01T00:00:60",
        "2023-01-01T00:00:00Z",
        " 2023-01-01T00:00:00",
        "0000-01-01T00:00:00",
    ),
    *(
        "2023-1-5T1:2:3",
        "2023-03-12T02:30:00",
        "2023-11-05T01:30:00",
        "2020-02-29T23:59:59",
    ),
    *(
        "1969-12-31T23:59:59",
        "1900-02-29T00:00:00",
        "2023-13-01T00:00:00",
        "2023-04-31T00:00:00",
    ),
]
EDGE_CASE_LOCATIONS = [
    *(("40.5", "-74.0"), ("40.50", "-74.0"), (" 40.5", "-74")),
    *(("40.6", "-74.05"), ("40.7", "-74.1")),
    *(
        ("90", "0"),
        ("90", "120"),
        ("89.9", "-60"),
        ("-90", "180"),
        ("0", "-0.0"),
        ("-0", "0"),
    ),
    *(
        ("10", "180"),
        ("10", "-180"),
        ("10.05", "179.95"),
        ("10.1", "-179.9"),
        ("-33.9", "18.6"),
    ),
    *((None, None), ("5", None), (None, "5"), ("", "")),
    *(("99.9", "999"), ("4'0", "7\\4"), ("NaN", "1")),
    *(("～", "1"), ("\U0001f321", "1")),
]


def make_edge_case_observations(rng: random.Random, n_series: int) -> list[dict]:
    """Generate time series near calendar and DST boundaries, with station skew and dirty values."""
    start_dates = [
        "2021-12-29",
        "2022-03-09",
        "2022-12-29",
        "2023-03-09",
        "2023-06-28",
        "2023-11-02",
    ]
    rows = [HEADER_ROW]
    for _ in range(n_series):
        station_idx = rng.choice(
            [
                0,
                rng.randrange(len(EDGE_CASE_LOCATIONS)),
                rng.randrange(len(EDGE_CASE_LOCATIONS)),
            ]
        )
        obs_time = dt.datetime.fromisoformat(rng.choice(start_dates)) + dt.timedelta(
            hours=rng.randrange(48)
        )
        base_temp, spread = rng.choice([(20, 6), (50, 0), (50, 30), (92, 4)])
        for _ in range(30):
            obs_time += dt.timedelta(
                minutes=rng.choice([0, 20, 60, 180, 360, 360, 360, 361, 1440, 1441])
            )
            row = make_observation(
                obs_time,
                (
                    base_temp + rng.randint(-spread, spread)
                    if rng.random() < 0.97
                    else 300
                ),
                rng.choice([0, 3, 8, 12.5, -1]),
                EDGE_CASE_LOCATIONS[
                    station_idx if rng.random() < 0.99 else station_idx - 1
                ],
                f"S{station_idx:02d}",
                ELEVATION=rng.choice([None, "12.5", "x"]),
                REPORT_TYPE=rng.choice(["FM-15", "FM-15 ", "SOM  ", "som", None]),
                HourlyDewPointTemperature=rng.choice([None, "30", "-5"]),
                HourlyRelativeHumidity=rng.choice(["0", "55", "140"]),
                HourlyWindDirection=rng.choice(["010", "270", "360", "361", "VRB"]),
                HourlyPrecipitation=rng.choice([None, "0.00", "0.25", "T", "-1"]),
                HourlySkyConditions=rng.choice(
                    [None, "BKN:07 20 BKN:07 260", "xCLR:00 FEW"]
                ),
                HourlyPresentWeatherType=rng.choice([None, "-FZ:8 RA:02 |FZRA |"]),
                MonthlyMeanTemperature=rng.choice([None, "41.5", "40", "41s"]),
                file_year=obs_time.year,
                received_at=obs_time.replace(hour=0, minute=0)
                + dt.timedelta(rng.choice([-1, 1, 3, 90])),
            )
            if rng.random() < 0.3:
                row[rng.choice([TEMPERATURE, rng.choice(HOURLY_FIELDS)])] = rng.choice(
                    EDGE_CASE_CELLS
                )
            if rng.random() < 0.04:
                row["DATE"] = rng.choice(EDGE_CASE_DATES)
            rows += [row] * rng.choice([1] * 19 + [3])
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    observations = make_edge_case_observations(rng, 90)
    extreme_dates = [
        "0001-01-01T00:00:00",
        "1582-10-10T12:00:00",
        "9999-12-31T23:59:59",
    ]
    observations += [
        make_observation(time, 1, 1, (n, n), f"F{n}")
        for n, time in enumerate(extreme_dates, 1)
    ]
    valid_line = csv_line(
        make_observation(
            "2023-05-01T00:00:00", 1, REM='a ""b"", c' * 5000, NAME=" X, Y "
        )
    )
    edge_case_lines = [
        *(
            "",
            " ",
            ",",
            '"',
            '""',
            '"""',
            '""""',
            'a"b',
            '"a"b',
            '"a" ,"b"',
            "junk",
            "a,,LATITUDE",
        ),
        *(
            valid_line,
            valid_line[:-1],
            valid_line[:40],
            valid_line + ',"more"',
            valid_line + ',"cut',
            HEADER,
            "\x00,\x0b, ",
        ),
        "A,2023-05-02T00:00:00,1,2,,,,,,,33",
        "A,2023-05-02T00:00:00,1,2" + "," * 121,
        "A,2023-05-02T00:00:00,1,2" + ',""' * 16 + '"',
    ]

    def make_station_file(**options) -> bytes:
        return make_csv(
            *rng.sample(observations, 25), *rng.sample(edge_case_lines, 5), **options
        )

    contents = [
        *(make_station_file(end=end) for end in ("\n", "\n", "\r\n", "\r")),
        b"\xef\xbb\xbf" + make_station_file(),
        b"\xef\xbb\xbf\xef\xbb\xbf" + make_station_file(),
        make_station_file().rstrip(),
        make_station_file(header=HEADER.replace('"', "")),
        make_station_file(header=HEADER + ',"Extra"'),
        b"\xef\xbb\xbf" + make_station_file(header=HEADER + ","),
        make_station_file(header=HEADER.replace("LATITUDE", "LAT")),
        make_station_file()
        + b'"A","2023-01-01T00:00:00","1","2","","bad \xff\xe2\x82 bytes"\n',
        *(
            b"\n" + make_station_file(),
            HEADER.encode(),
            b"",
            b"<html>Not here</html>",
            None,
        ),
    ]
    names = [f"{n}.csv" for n in range(len(contents) - 5)]
    names += ["_a.csv", ".csv", "a b%20+é[1]*:.csv", "x" * 300 + ".csv", "../up.csv"]
    year_by_folder = {
        f"{HOST}/a/2022/": 2022,
        f"{HOST}/a/2023/": 2023,
        f"{HOST}/b c/2023/": 2023,
    }
    responses = [
        make_response(url + name, content, rng.choice([200] * 12 + [404, None]), year)
        for url, year in year_by_folder.items()
        for name, content in zip(rng.sample(names, len(names)), contents)
    ]
    responses += [
        make_response(f"{HOST}/a/2023/{name}", contents[0])
        for name in ("OLD.CSV", "notes.txt")
    ]
    pages = [
        page(
            3 * n + version,
            url,
            [*rng.choices(names, k=25), "gone.csv", "OLD.CSV"],
            last_modified,
            year=year,
        )
        for n, (url, year) in enumerate(year_by_folder.items())
        for version, last_modified in enumerate(["1", "2", "2" if n else " <b>3</b> "])
    ]
    pages += [
        page(20, f"{HOST}/a/2023/", ["failed.csv"], status=503),
        page(21, f"{HOST}/c/2023/", ["0.csv"]),
        page(22, f"{HOST}/c/2023/", [], html="<p>Moved</p>"),
        page(23, f"{HOST}/a/", ["2023/0.csv", "2023/1.csv"]),
        page(24, f"{HOST}/d/2023/", [], html=None, status=None),
    ]

    duplicate_entry_zip = make_zip(("a.csv", contents[0]), ("a.csv", contents[1]))
    extra_entries = [
        ("old/a.csv", contents[0]),
        ("../b.csv", contents[0]),
        ("C.CSV", contents[0]),
    ]
    archives = [
        make_zip(*zip(names, contents[:-1]), method=zipfile.ZIP_DEFLATED),
        *(
            make_zip(*zip(names, rng.sample(contents[:-1], 6)), *extra_entries)
            for _ in range(5)
        ),
        *(
            duplicate_entry_zip,
            duplicate_entry_zip.replace(b"STATION", b"STATIOM", 1),
            duplicate_entry_zip[:-30],
        ),
        *(make_zip(), make_zip(*extra_entries)),
        *(b"", None, b"<html></html>"),
    ]
    averages_lines = [
        *(
            "('40.5', '-74.0', [[20.0, 8.5], [nan, 4.0], [60]])",
            "('', '', [[1e1], [-.5, +2., 9]])",
        ),
        *(
            "('x', '1', [[np.float32(1.5)], [np.float64(nan), nan]])",
            "('[[1]]', ', ', [[nan]])",
        ),
        *(None, "", "('1', '2', [])", "('1', '2', [[]])"),
        *("('1', '2', [[1,2]])", "('1', '2', [[1]]"),
        *("('1', '2', [[NaN]])", "('1', '2', [[inf]])"),
        *("('1', '2', [[1e999]])", "('1', '2', [[1]]) "),
        *("('1\\', '2', [[1]])", "('1', '2', [[ 1]])", "('1', '2', [[np.float16(1)]])"),
        "('3', '4', [" + ", ".join(["[1.5, 2.5]"] * 3000) + "])",
    ]
    pattern_lists = [
        None,
        [],
        [None],
        [""],
        ["WIND", "speed"],
        ["sKy"],
        ["Dry.ulb", "%"],
        ["latitude"],
    ]
    lines = [None, *edge_case_lines, *map(csv_line, rng.sample(observations, 150))]
    return {
        "observations": observations,
        "csv_lines": [
            {
                "file_id": n % 3 - 1,
                "line_no": n + 1,
                "landed_at": NOON + dt.timedelta(delay_days),
                "line": line,
            }
            for n, line in enumerate(lines)
            for delay_days in rng.sample(range(9), rng.choice([1, 1, 2]))
        ],
        "station_files": responses,
        "listing_pages": pages,
        "weather_archives": [
            {
                "archive_id": n - 2,
                "year": {3: 2022, 4: 2**31 - 1}.get(n, 2023),
                "landed_at": (
                    NOON + dt.timedelta(rng.randrange(4))
                    if content
                    else dt.datetime.min
                ),
                "content": content,
            }
            for n, content in enumerate(archives)
        ],
        "averages_lines": [
            {"run_id": run_id, "line_no": n + 1, "line": line}
            for run_id, run_lines in enumerate(
                [
                    averages_lines,
                    averages_lines[:1],
                    averages_lines[3:4],
                    averages_lines[:2] * 2,
                ]
            )
            for n, line in enumerate(run_lines)
        ],
        "field_requests": [
            {"request_id": n, "patterns": patterns}
            for n, patterns in enumerate(pattern_lists)
        ],
    }
