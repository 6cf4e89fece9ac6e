"""Test the column expressions with explicit edge cases and property-based inputs."""

import ast
import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.functions import csv_cells, times, tuple_text
from skytally.functions.addresses import stored_name
from skytally.functions.cells import flagged_number, nan_to_null, number, short_number
from skytally.layout import COLUMNS, HOURLY_FIELDS, match_hourly_fields
from tests import by_hand
from tests.samples import HEADER, EDGE_CASE_CELLS, EDGE_CASE_DATES

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def fixed_size_lists(elements):
    return st.lists(elements, min_size=150, max_size=150)


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"it {data_type}")
    return [row[0] for row in df.select(column_fn("it")).collect()]


def test_layout():
    assert len(set(COLUMNS)) == 125
    assert HOURLY_FIELDS == COLUMNS[8:24]


@pytest.mark.parametrize(
    ("patterns", "places"),
    [
        (["LATITUDE", "LONGITUDE", "HourlyDryBulbTemperature"], [10]),
        (["temperature"], [9, 10, 20]),
        (["WindSpeed", None, "drybulb"], [10, 23]),
        (["wind", "speed"], [21, 22, 23]),
    ],
)
def test_patterns_select_hourly_fields_once_and_in_order(patterns, places):
    assert match_hourly_fields(patterns) == [COLUMNS[index] for index in places]


@pytest.mark.parametrize(
    "patterns", [[], ["DailySnowfall"], ["S\N{KELVIN SIGN}y"], ["Dry.ulb"]]
)
def test_raises_when_no_hourly_field_matches(patterns):
    with pytest.raises(ValueError, match="no hourly field"):
        match_hourly_fields(patterns)


def test_number_parsing(spark):
    cells = [
        *EDGE_CASE_CELLS,
        "45\n",
        "4\n5",
        "\x0045",
        "1.7e308",
        "-1e999",
        "9" * 400,
        "1e-999",
    ]
    assert evaluate(spark, number, cells) == [by_hand.number(cell) for cell in cells]
    assert evaluate(spark, flagged_number, ["45s", " 2.5V ", "45", "45ss"]) == [
        45,
        2.5,
        None,
        None,
    ]
    assert evaluate(spark, nan_to_null, [float("nan"), 1.0, None], "double") == [
        None,
        1.0,
        None,
    ]


@hypothesis_settings
@given(fixed_size_lists(st.text("0159+-.eE \tdx", max_size=5)))
def test_number_parsing_on_generated_input(spark, cells):
    assert evaluate(spark, number, cells) == [by_hand.number(cell) for cell in cells]


def test_short_number_fast_path_matches_reference(spark):
    characters = ["", "٣", *map(chr, range(128))]
    cells = [
        *EDGE_CASE_CELLS,
        *(first + second for first in characters for second in characters),
    ]
    assert evaluate(spark, short_number, cells) == [
        by_hand.number(cell) for cell in cells
    ]


def test_timestamp_parsing(spark):
    texts = [
        *EDGE_CASE_DATES,
        "2023-01-01T00:00:00\n",
        "2023-01-01T00:00:00.5",
        "２０２３-01-01T00:00:00",
    ]
    assert evaluate(spark, times.parse_time, texts) == [
        by_hand.time(text) for text in texts
    ]


def test_timestamp_parsing_with_two_character_mutations(spark):
    texts = {"2023-01-05T01:02:03"}
    for _ in range(2):
        texts = {
            text[:i] + char + text[i + 1 :]
            for text in texts
            for i in range(19)
            for char in "09+-:. TZ"
        }
    texts = sorted(texts)
    assert evaluate(spark, times.parse_time, texts) == [
        by_hand.time(text) for text in texts
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_times = [dt.datetime(2023, 3, 12, 2, 30)]

    def truncate_to_hour(column):
        return times.seconds_to_timestamp(
            times.get_period_index(column, times.SECONDS_PER_HOUR)
            * times.SECONDS_PER_HOUR
        )

    assert evaluate(spark, truncate_to_hour, dst_gap_times, "timestamp_ntz") == [
        dt.datetime(2023, 3, 12, 2)
    ]


def test_strict_timestamp_parsing_reports_invalid_date(spark):
    with pytest.raises(Exception, match="DATE is not a time: 2023-02-30"):
        evaluate(
            spark,
            lambda column: times.parse_time(column, strict=True),
            ["2023-02-30T00:00:00"],
        )


@hypothesis_settings
@given(
    fixed_size_lists(
        st.lists(
            st.sampled_from(['"', ",", "é", '"a,"', '""', ',"b"', ",c"]), max_size=6
        )
    )
)
def test_csv_parsing_on_generated_input(spark, token_lists):
    lines = [None, *map("".join, token_lists)]
    parsed_rows = evaluate(
        spark, lambda line: csv_cells.split_cells(line, COLUMNS[:3]), lines
    )
    for row, cells in zip(parsed_rows, map(by_hand.cells, lines), strict=True):
        assert (
            list(row) == ([len(cells), *cells, None, None] if cells else [None] * 4)[:4]
        )


def test_standard_header(spark):
    valid = [
        HEADER,
        HEADER + "\r",
        "\ufeff" + HEADER + "\nrest",
        HEADER.replace('"', ""),
    ]
    invalid = ["", HEADER[:-1], "\ufeff" + HEADER + ",", HEADER.lower(), "\n" + HEADER]
    contents = [text.encode() for text in valid + invalid]
    actual = evaluate(spark, csv_cells.has_standard_header, contents, "binary")
    assert actual == [True] * len(valid) + [False] * len(invalid)


@hypothesis_settings
@given(fixed_size_lists(st.tuples(*[st.text("'\\[], a", max_size=4)] * 3)))
def test_readings_text_is_a_python_literal_and_round_trips(spark, rows):
    inner_list = tuple_text.format_inner_list(tuple_text.quoted("cell"))
    lines_df = spark.createDataFrame(
        rows, "lat string, lon string, cell string"
    ).select(
        tuple_text.format_location_line(
            F.concat_ws(", ", inner_list, inner_list)
        ).alias("line")
    )
    parsed_df = lines_df.withColumns(tuple_text.parse_line_location("line"))
    actual = parsed_df.withColumn("n", tuple_text.count_inner_lists("line")).collect()
    for (lat, lon, cell), row in zip(rows, actual, strict=True):
        assert ast.literal_eval(row.line) == (lat, lon, [[cell], [cell]])
        assert (row.lat, row.lon, row.n) == (lat or None, lon or None, 2)


@hypothesis_settings
@given(fixed_size_lists(st.none() | st.floats(allow_nan=False, allow_infinity=False)))
def test_averages_text_preserves_precision(spark, values):
    def round_trip(column):
        line = F.concat(
            F.lit("('1', '2', [["), tuple_text.format_double(column), F.lit("]])")
        )
        return tuple_text.parse_line_averages(line)

    assert evaluate(spark, round_trip, values, "double") == [
        [[value]] for value in values
    ]


def test_stored_names_are_flat_distinct_and_keep_their_suffix(spark):
    urls = [
        "../../a.csv",
        "_a.csv",
        "a b.csv",
        "a_b.csv",
        "x" * 999 + ".csv",
        "y" + "x" * 999 + ".csv",
    ]
    names = evaluate(spark, stored_name, urls)
    assert len(set(names)) == len(urls)
    assert all(
        name[0].isalnum() and name.endswith(".csv") and "/" not in name
        for name in names
    )
    assert max(map(len, names)) < 100
