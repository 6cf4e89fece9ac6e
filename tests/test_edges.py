"""Edge-case tests for queries, using small inputs and hand-computed expected results."""

import datetime as dt
import math

import pytest

from skytally.layout import DEW_POINT, TEMPERATURE, WIND_SPEED
from skytally.queries.catalog import all_queries
from tests.compare import assert_same_rows
from tests.samples import HOST, NOON, page, make_observation, write_tables

NEW_YEAR = dt.datetime(2024, 1, 1)
KM_PER_DEGREE = math.radians(6371)


def at(hours: float = 0, seconds: int = 0) -> dt.datetime:
    return NEW_YEAR + dt.timedelta(hours=hours, seconds=seconds)


def mid_month_observation(month: str, temperature, **options) -> dict:
    return make_observation(f"{month}-15T12:00:00", temperature, **options)


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query on the given observations and checks selected columns."""

    def assert_query_result(
        query_name, rows, columns, expected, where="true", **tables
    ):
        result = all_queries()[query_name](
            spark, write_tables(tmp_path, observations=rows, **tables)
        )
        assert_same_rows(result.filter(where).select(columns.split()), expected)

    return assert_query_result


def test_daily_summaries_split_at_midnight_and_use_earliest_high(check):
    rows = [
        make_observation(at(-9), 30, 2),
        make_observation(at(-5), 0),
        make_observation(at(0, -1), 30),
        make_observation(at(), "45s", 7),
    ]
    expected = [(3, 0.0, 30.0, 20.0, at(-9), 2.0), (0, None, None, None, None, 7.0)]
    check(
        "daily_summaries",
        rows,
        "n_temperatures low high mean high_time wind_speed",
        expected,
    )


def test_diurnal_cycle_treats_december_as_winter_and_weights_hours_equally(check):
    rows = [
        make_observation(at(-24, 3599), 10),
        make_observation(at(), 20),
        make_observation(at(1), 45),
        mid_month_observation("2024-03", 9),
    ]
    expected = [("DJF", 0, 2, -15.0), ("DJF", 1, 1, 15.0), ("MAM", 12, 1, 0.0)]
    check("diurnal_cycle", rows, "season hour n departure", expected)


def test_anomaly_is_null_for_month_observed_in_only_one_year(check):
    rows = [
        mid_month_observation("2022-01", 10),
        mid_month_observation("2022-01", 10),
        mid_month_observation("2023-01", 40),
        mid_month_observation("2023-02", 5),
    ]
    expected = [
        ("2022-01", 25.0, -15.0),
        ("2023-01", 25.0, 15.0),
        ("2023-02", 5.0, None),
    ]
    check("monthly_anomalies", rows, "month normal anomaly", expected)


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(check):
    rows = [
        make_observation(at(-3, 3599), 0),
        make_observation(at(3), 6),
        make_observation(at(10), 9),
    ]
    expected = [(at(n - 3), float(n), int(n in (0, 6))) for n in range(7)] + [
        (at(10), 9.0, 1)
    ]
    check("hourly_series", rows, "hour_start temperature n", expected)


def test_rolling_window_excludes_row_exactly_one_day_old(check):
    rows = [
        make_observation(at(-12), 0),
        make_observation(at(12, -1), 10),
        make_observation(at(12), 40),
        make_observation(at(12), 40),
    ]
    expected = [
        (at(-12), 1, 0.0, 0.0),
        (at(12, -1), 2, 5.0, 0.0),
        (at(12), 3, 30.0, 10.0),
    ]
    check("rolling_day_means", rows, "obs_time n mean low", expected)


def test_heat_and_frost_spells_use_inclusive_thresholds_and_span_years(check):
    temps_by_day = {
        -2: (89.9, 32),
        -1: (90, 32),
        0: (95, 20),
        1: (90, 32.1),
        3: (99, 0),
        4: (99, 0),
    }
    rows = [
        make_observation(at(24 * day), value)
        for day, values in temps_by_day.items()
        for value in values
    ]
    expected = [("heat", at(-24).date(), 3, 95.0), ("frost", at(-48).date(), 3, 20.0)]
    check("heat_and_frost_spells", rows, "kind first_day n_days extreme", expected)


def test_degree_days_use_midpoint_and_reset_in_january(check):
    rows = [mid_month_observation("2023-11", value) for value in (50, 51, 71)] + [
        mid_month_observation("2023-12", 70),
        mid_month_observation("2024-01", 65),
    ]
    expected = [
        ("2023-11", 4.5, 4.5, 0.0),
        ("2023-12", 0.0, 4.5, 5.0),
        ("2024-01", 0.0, 0.0, 0.0),
    ]
    check(
        "monthly_degree_days",
        rows,
        "month heating heating_to_date cooling_to_date",
        expected,
    )


def test_calm_readings_are_counted_and_opposite_wind_vectors_cancel(check):
    winds_by_month = {
        "01": [(9, "90"), (0, "VRB"), (5, "VRB"), (5, "361")],
        "02": [(4, "360"), (4, "180")],
    }
    rows = [
        mid_month_observation(
            f"2023-{month}", None, wind=speed, HourlyWindDirection=direction
        )
        for month in winds_by_month
        for speed, direction in winds_by_month[month]
    ]
    expected = [(2, 1, -4.5, 0.0, 90.0), (2, 0, 0.0, 0.0, None)]
    check("monthly_wind_vectors", rows, "n n_calm east north direction", expected)


def test_trace_hours_exclude_hours_with_measurable_precipitation(check):
    readings = [
        (0, "T"),
        (0.5, "0.25"),
        (0.9, "0.5"),
        (1, " T "),
        (1, "0"),
        (2, "-1"),
        (24, "0.25"),
    ]
    rows = [
        make_observation(at(hours), HourlyPrecipitation=value)
        for hours, value in readings
    ]
    columns = "n_hours total n_wet_hours n_trace_hours max_day"
    check("monthly_precipitation", rows, columns, [(3, 0.75, 2, 1, 0.5)])


def test_codes_are_counted_once_per_row_and_require_colon(check):
    coded_fields = {
        "HourlySkyConditions": "BKN:07 20 BKN:07",
        "HourlyPresentWeatherType": "-FZ:8 |RA |",
    }
    expected = [("BKN", 1, 0.5), ("FZ", 1, 0.5)]
    check(
        "coded_field_frequencies",
        [make_observation(NOON, **coded_fields), make_observation(NOON)],
        "code n share",
        expected,
    )


def test_quality_profile_assigns_each_value_to_one_category(check):
    rows = [
        make_observation("someday", value)
        for value in (None, " ", " 5. ", "-.5", "45s", "45ss", "M")
    ]
    columns = "n_empty n_numbers n_flagged n_other lo hi top_other"
    where = "n_empty < 7"
    check(
        "field_quality_profile", rows, columns, [(2, 2, 1, 2, -0.5, 5.0, "45ss")], where
    )


def test_coverage_includes_missing_months_and_handles_leap_years(check):
    rows = [
        mid_month_observation("2023-12", "M"),
        mid_month_observation("2024-02", 1),
        mid_month_observation("2024-02", 2),
    ]
    expected = [
        ("2023-12", 1, 0, 0.0),
        ("2024-01", 0, 0, 0.0),
        ("2024-02", 2, 1, 1 / 24 / 29),
    ]
    check("monthly_coverage", rows, "month n_rows n_hours coverage", expected)


def test_computes_mean_for_each_cleaning_strategy(check):
    rows = [
        make_observation(at(), 10),
        make_observation(at(), "10.0"),
        make_observation(at(0.5), 40),
        make_observation(at(1), 100),
    ]
    rows += [make_observation(at(2), "90s"), make_observation(at(2), "90S")]
    columns = "plain without_repeats by_hour with_suspect"
    check("cleaning_effect_on_means", rows, columns, [(40.0, 50.0, 60.0, 50.0)])


def test_detects_spikes_and_stuck_values_at_thresholds(check):
    series = {
        "spike": [(0, 0), (6, 20), (12, 0)],
        "low": [(0, 0), (6, 19.9), (12, 0)],
        "unlinked": [(0, 0), (6.01, 50), (12, 0)],
        "stuck": [(hours, 7) for hours in (0, 1, 2, 3, 6, 12)],
        "brief": [(hours, 7) for hours in (0, 1, 2, 3, 6, 11.99)],
    }
    rows = [
        make_observation(at(hours), value, station=name)
        for name in series
        for hours, value in series[name]
    ]
    expected = [("spike", "spike", at(6), 1), ("stuck", "stuck", at(0), 6)]
    check("suspect_temperatures", rows, "station kind first_time n_points", expected)


def test_reformatted_or_reverted_coordinates_start_new_location_version(check):
    lat_history = [(0, "40.5"), (1, "40.5"), (1, "40.50"), (2, "40.5"), (3, "40.5")]
    rows = [make_observation(at(hours), at=(lat, 0)) for hours, lat in lat_history]
    expected = [(1, "40.5", at(1), 1), (2, "40.50", at(2), 1), (3, "40.5", None, 2)]
    check("station_location_history", rows, "version lat valid_to n_times", expected)


def test_reconciliation_uses_latest_numeric_monthly_summary(check):
    summaries = [("SOM", "99", 0), ("SOM  ", "8", 1), ("SOM", "M", 2), ("SOD", "7", 3)]
    rows = [
        mid_month_observation("2023-01", 10),
        mid_month_observation("2023-02", 5),
    ] + [
        mid_month_observation(
            "2023-01",
            None,
            REPORT_TYPE=report_type,
            MonthlyMeanTemperature=mean,
            received_at=at(hours),
        )
        for report_type, mean, hours in summaries
    ]
    expected = [(10.0, 8.0, 2.0), (5.0, None, None)]
    check("reconcile_monthly_summaries", rows, "computed reported difference", expected)


def test_dew_point_equal_to_temperature_is_valid(check):
    rows = [
        make_observation(NOON, 50, **{DEW_POINT: value})
        for value in ("50", "53", "60s")
    ]
    expected = [("dew_point_above_temperature", 2, 1, 3.0)]
    check("contradictory_readings", rows, "rule n_checked n_broken worst", expected)


def test_delivery_delays_use_calendar_days(check):
    rows = [
        make_observation(at(23.9), received_at=at(hours)) for hours in (-1, 24, 47, 48)
    ]
    expected = [(-1, 1, 0.25), (1, 2, 0.75), (2, 1, 1.0)]
    check("delivery_delays", rows, "delay_days n_rows share_arrived", expected)


def test_correlations_use_pairwise_complete_rows(check):
    readings = [(1, 6, "4"), (2, 4, "4"), (3, 2, None), (90, "5s", None)]
    rows = [
        make_observation(NOON, temperature, wind, **{DEW_POINT: dew_point})
        for temperature, wind, dew_point in readings
    ]
    expected = [
        (TEMPERATURE, WIND_SPEED, 3, 2.0, 4.0, -1.0),
        (DEW_POINT, TEMPERATURE, 2, 4.0, 1.5, None),
        (DEW_POINT, WIND_SPEED, 2, 4.0, 5.0, None),
    ]
    check(
        "field_correlations",
        rows,
        "field_a field_b n mean_a mean_b correlation",
        expected,
    )


def test_finds_nearest_locations_across_antimeridian(check):
    rows = [
        make_observation(NOON, at=(0, lon))
        for lon in ("179.5", "179.50", "-179.5", "177.5", "181")
    ]
    expected = [
        (1, "179.50", 0.0),
        (2, "-179.5", KM_PER_DEGREE),
        (3, "177.5", 2 * KM_PER_DEGREE),
    ]
    check(
        "nearest_locations",
        rows,
        "place other_lon distance_km",
        expected,
        "lon = '179.5'",
    )


def test_compares_neighbours_within_50_km_across_antimeridian(check):
    daily_means_by_lon = {"179.9": (1, 2, 9), "-179.66": (5, 4), "179.44": (0, 0)}
    rows = [
        make_observation(at(24 * day), value, at=(0, lon))
        for lon in daily_means_by_lon
        for day, value in enumerate(daily_means_by_lon[lon])
    ]
    expected = [("-179.66", "179.9", 2, 3.0, -1.0)]
    check("neighbour_agreement", rows, "lon_a lon_b n_days bias correlation", expected)


def test_locations_merge_transitively_by_distance_and_shared_station(check):
    station_lons = [
        ("A", "0"),
        ("B", "0.13"),
        ("C", "0.26"),
        ("C", "50"),
        ("D", "0.4"),
        ("D", "999"),
    ]
    rows = [
        make_observation(NOON, at=(0, lon), station=name)
        for name, lon in [*station_lons, ("A", "999")]
    ]
    expected = [(lon, "0", 4) for _, lon in station_lons[:4]] + [("0.4", "0.4", 1)]
    check("merge_nearby_locations", rows, "lon site_lon n_locations", expected)


def test_interpolation_clamps_source_distance_to_at_least_1_km(check):
    rows = [
        make_observation(NOON, value, at=(lat, 0.25))
        for lat, value in ((0.25, 0), (1.25, 90), (1.65, 9))
    ]
    expected = [(2, 90 / (KM_PER_DEGREE**2 + 1))]
    check(
        "interpolated_surface",
        rows,
        "n_sources value",
        expected,
        "cell_x = 0 AND cell_y = 0",
    )


def test_poles_are_mappable_and_equivalent_coordinates_share_a_point(check):
    rows = [
        make_observation(None, at=(lat, -180)) for lat in ("90", "90.0", "90.01", None)
    ]
    expected = [
        (90.0, True, 2),
        (90.0, True, 2),
        (90.01, False, None),
        (None, False, None),
    ]
    check("geo_points", rows, "y mappable n_spellings", expected)


def test_heatmap_frames_share_scale_excluding_unmappable_locations(check):
    rows = [
        mid_month_observation("2023-01", 0),
        mid_month_observation("2023-02", 5),
        mid_month_observation("2023-03", 10),
        mid_month_observation("2023-03", 99, at=(91, 0)),
    ]
    expected = [("2023-01", 10.0, 0), ("2023-02", 10.0, 128), ("2023-03", 10.0, 255)]
    check("monthly_heatmap_frames", rows, "month hi color_index", expected)


def test_yearly_change_compares_only_months_one_year_apart(check):
    rows = [
        mid_month_observation("2021-01", 0),
        mid_month_observation("2023-01", 50),
        mid_month_observation("2022-02", 10),
        mid_month_observation("2023-02", 7),
    ]
    check("yearly_change_map", rows, "year n_months change", [(2023, 1, -3.0)])


def test_warmest_and_coldest_rankings_break_ties_by_location(check):
    rows = [
        mid_month_observation("2023-01", value, at=(lat, 0))
        for lat, value in (("9", 5), ("10", 5), (None, 1))
    ]
    expected = [
        ("warmest", 1, "10"),
        ("warmest", 2, "9"),
        ("coldest", 1, None),
        ("coldest", 2, "10"),
    ]
    check("extreme_locations", rows, "side place lat", expected, "place < 3")


def test_grid_cells_floor_negative_coordinates(check):
    rows = [
        mid_month_observation("2023-01", value, at=(0, lon))
        for lon, value in ((-0.1, 1), (-4, 3), (0, 8))
    ]
    expected = [(-1, 2, 2.0), (0, 1, 8.0)]
    check(
        "gridded_heatmap", rows, "cell_x n_locations value", expected, "cell_size = 4"
    )


def test_grid_cells_are_weighted_by_area_not_station_count(check):
    rows = [
        mid_month_observation("2023-01", value, at=(lat, 180))
        for lat, value in ((90, 0), (85, 0), (-0.1, 60))
    ]
    polar_weight, tropical_weight = (
        math.cos(math.radians(latitude)) for latitude in (87.5, 2.5)
    )
    expected = [
        ("north", 1, 0.0),
        ("south", 1, 60.0),
        ("globe", 2, 60 * tropical_weight / (polar_weight + tropical_weight)),
    ]
    check("area_weighted_means", rows, "area n_cells temperature", expected)


def test_listing_changes_compare_only_two_latest_successful_pages(check):
    listings = [
        ("a.csv z.csv", "old"),
        ("a.csv b.csv", "old"),
        ("b.csv c.csv", "new"),
        ("", ""),
    ]
    pages = [
        page(n, HOST, names.split(), last_modified)
        for n, (names, last_modified) in enumerate(listings)
    ]
    pages[-1]["status"] = 503
    expected = [("a.csv", "removed"), ("b.csv", "modified"), ("c.csv", "added")]
    check("listing_changes", [], "name change", expected, listing_pages=pages)


def test_overlapping_patterns_select_a_field_once(check):
    pattern_lists = [["DRYBULB", "bulbtemp"], ["dry.ulb"], [" drybulb", None]]
    requests = [
        {"request_id": n, "patterns": patterns}
        for n, patterns in enumerate(pattern_lists)
    ]
    rows = [
        mid_month_observation("2023-01", 10),
        mid_month_observation("2023-01", 20),
        mid_month_observation("2023-02", 45),
        mid_month_observation("2023-03", "M"),
    ]
    columns = "request_id field n_months value"
    expected = [(0, TEMPERATURE, 2, 30.0)]
    check("requested_field_means", rows, columns, expected, field_requests=requests)
