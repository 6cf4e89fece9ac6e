"""Validate estimates against exact values, fits against NumPy, and models on held-out data."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.layout import HOURLY_FIELDS, TEMPERATURE
from skytally.models import breakpoints, patterns, predictions, seasons
from skytally.operators.estimates import field_quantiles
from skytally.operators.heatmaps import filter_mappable
from skytally.operators.readings import timed_rows, cast_numeric_fields
from skytally.queries import estimates, quality
from skytally.queries.inputs import read_monthly, read_observations, read_timed
from tests.compare import assert_same_rows, collect_rows
from tests.samples import NOON, create_df, make_observation

MONTHS = [f"{2021 + n // 12}-{n % 12 + 1:02d}" for n in range(36)]
SEASONS = ["djf", "mam", "jja", "son"]


def create_monthly_df(spark, rows):
    data = [
        (str(lat), str(lon), month, float(value)) for lat, lon, month, value in rows
    ]
    return spark.createDataFrame(
        data, "lat string, lon string, month string, temperature double"
    )


def rms(errors) -> float:
    return math.sqrt((errors**2).mean())


@pytest.fixture
def readings(spark, tables):
    df = cast_numeric_fields(read_timed(spark, tables, *HOURLY_FIELDS), HOURLY_FIELDS)
    pdf = (
        df.withColumn("obs_time", F.col("obs_time").cast("string"))
        .toArrow()
        .to_pandas()
    )
    return pdf.assign(month=pdf["obs_time"].str[:7])


def test_approx_quantiles_are_within_rank_error_bound(spark, tables, readings):
    groups = (
        readings.melt("month", list(HOURLY_FIELDS))
        .dropna()
        .groupby(["variable", "month"])
    )
    result = (
        estimates.approx_field_quantiles(spark, tables)
        .toPandas()
        .sort_values("percent")
    )
    assert len(result) == 5 * len(groups)
    for key, quantiles in result.groupby(["field", "month"]):
        values = groups.get_group(key)["value"].to_numpy()
        assert quantiles["value"].is_monotonic_increasing
        for row in quantiles.itertuples():
            assert row.n == len(values) and row.value in values
            assert (values < row.value).sum() <= (row.percent + 1) / 100 * row.n + 1
            assert (values <= row.value).sum() >= (row.percent - 1) / 100 * row.n - 1


def test_approx_quantiles_on_high_cardinality_values(spark):
    values = np.array([n**1.5 if n % 3 else 5e5 for n in range(30_000)])
    df = spark.createDataFrame(
        [(NOON, str(value)) for value in values], "obs_time timestamp_ntz, f string"
    )
    for row in field_quantiles(df, ["f"], range(1, 100), accuracy=200).collect():
        assert (values < row.value).mean() <= row.percent / 100 + 1 / 200
        assert (values <= row.value).mean() >= row.percent / 100


def test_approx_distinct_counts_are_within_tolerance(spark, tables, readings):
    result = estimates.approx_network_coverage(spark, tables).collect()
    assert {row.period for row in result} == {
        *readings["month"],
        *readings["month"].str[:4],
        "all",
    }
    readings["hour"] = readings["obs_time"].str[:13]
    for row in result:
        period_rows = readings[
            readings["month"].str.startswith(row.period.replace("all", ""))
        ]
        assert row.n_rows == len(period_rows)
        for estimate, keys in zip(
            row[2:], (["station"], ["lat", "lon"], ["station", "hour"])
        ):
            assert estimate == pytest.approx(
                len(period_rows[keys].drop_duplicates()), rel=0.03
            )


def test_sampled_means_are_within_tolerance_and_deterministic(spark, tables, readings):
    by_month = readings.dropna(subset="temperature").groupby("month")["temperature"]
    result = collect_rows(estimates.sampled_monthly_estimates(spark, tables))
    assert len(result) == len(by_month)
    for month, n, n_sampled, estimate in result:
        values = by_month.get_group(month)
        assert n == len(values) and abs(n_sampled - n / 10) <= 1.5 * math.sqrt(n) + 3
        assert (estimate is None) == (n_sampled == 0)
        if n_sampled >= 30:
            assert abs(estimate - values.mean()) <= 5 * values.std(ddof=0) / math.sqrt(
                n_sampled
            )
    assert_same_rows(estimates.sampled_monthly_estimates(spark, tables), result)


def test_gap_adjustment_matches_twenty_backfitting_iterations(spark, tables):
    monthly = filter_mappable(read_monthly(spark, tables)).toPandas()
    expected = []
    for _, cell in monthly.groupby([monthly["y"] // 10, monthly["x"] // 10]):
        means, month_effect = cell["temperature"], 0.0
        for _ in range(20):
            level = (
                (means - month_effect)
                .groupby([cell["lat"], cell["lon"]])
                .transform("mean")
            )
            month_effect = (means - level).groupby(cell["month"]).transform("mean")
        adjusted = level + month_effect.groupby(cell["month"]).first().mean()
        for location, rows in cell.groupby(["lat", "lon"]):
            expected.append(
                (
                    *location,
                    len(rows),
                    rows["temperature"].mean(),
                    adjusted[rows.index[0]],
                )
            )
    assert_same_rows(estimates.gap_adjusted_location_means(spark, tables), expected)


def test_seasonal_fit_recovers_noiseless_cycle_and_excludes_sparse_series(spark):
    curve = {
        ym: 50 + 2 * n / 12 + 15 * math.cos(math.pi * n / 6 + 1)
        for n, ym in enumerate(MONTHS)
    }
    rows = [(1, 1, month, curve[month]) for month in MONTHS[5:23]]
    rows += [(2, 2, month, 1) for month in MONTHS[:17]]
    rows += [
        (3, 3, f"{year}-0{month}", 1)
        for year in range(2015, 2024)
        for month in range(1, 6)
    ]
    fits_df = seasons.seasonal_trend_fit(create_monthly_df(spark, rows))
    assert_same_rows(fits_df, [("1", "1", 18, 50.0, 2.0, 15.0, 0.0)])


def test_seasonal_fits_solve_the_normal_equations(spark, typical):
    expected = []
    for coords, rows in (
        read_monthly(spark, typical).fillna("").toPandas().groupby(["lat", "lon"])
    ):
        year = rows["month"].str[:4].astype(int)
        month = rows["month"].str[5:].astype(int)
        if len(rows) >= 18 and month.nunique() >= 6:
            t = year - 2021 + (month - 1) / 12
            design = np.column_stack(
                [t**0, t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
            )
            coeffs = np.linalg.solve(design.T @ design, design.T @ rows["temperature"])
            rmse = rms(rows["temperature"] - design @ coeffs)
            expected.append(
                (*coords, len(rows), *coeffs[:2], math.hypot(*coeffs[2:]), rmse)
            )
    assert expected
    assert_same_rows(estimates.seasonal_trend_fit(spark, typical).fillna(""), expected)


def test_locations_are_assigned_to_nearest_zone_centroid(spark, typical):
    zones = estimates.climate_zones(spark, typical).toPandas()
    centroids = zones.groupby("zone")[SEASONS].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        zones[SEASONS].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances[zones.index, zones["zone"]] <= distances.min(axis=1) + 0.1).all()


@pytest.mark.parametrize(
    "levels", [[5] * 9, [5, 5, 60, math.inf], [5] * 300 + list(range(6, 26))]
)
def test_identical_climates_share_a_zone_and_no_zone_is_empty(spark, levels):
    rows = [
        (n, 0, month, level / 3)
        for n, level in enumerate(levels)
        for month in MONTHS[:12:3]
    ]
    zones = seasons.climate_zones(create_monthly_df(spark, rows)).toPandas()
    assert zones.groupby("djf")["zone"].nunique().max() == 1
    assert zones["zone"].nunique() == min(5, len(set(levels)))


def with_temperature_outliers(df, condition: str):
    return df.withColumn(TEMPERATURE, F.expr(f"IF({condition}, '150', {TEMPERATURE})"))


def test_imputation_is_accurate_without_test_year_leakage(spark, typical):
    result = estimates.impute_temperatures(spark, typical).toPandas()
    errors = (result["predicted"] - result["temperature"]).abs()
    assert (
        errors.mean()
        < (result["temperature"] - result["temperature"].median()).abs().mean() / 10
    )
    perturbed_df = with_temperature_outliers(
        read_observations(spark, typical), "DATE >= '2023'"
    )
    rerun = predictions.impute_temperatures(perturbed_df).toPandas()
    np.testing.assert_allclose(
        np.sort(rerun["predicted"]), np.sort(result["predicted"])
    )


def test_location_predictions_have_no_target_leakage(spark, typical):
    result = estimates.predict_unmeasured_locations(spark, typical).toPandas()
    assert (
        rms(result["predicted"] - result["temperature"])
        < 0.5 * result["temperature"].std()
    )
    lat = result["lat"].mode()[0]
    perturbed_df = with_temperature_outliers(
        read_observations(spark, typical), f"LATITUDE = '{lat}'"
    )
    joined = result.merge(
        predictions.predict_locations(perturbed_df).toPandas(),
        on=["lat", "lon", "month"],
    )
    unchanged = np.isclose(joined["predicted_x"], joined["predicted_y"])
    assert unchanged[joined["lat"] == lat].all() and not unchanged.all()


def test_forecasts_beat_persistence_baseline_without_lookahead(spark, typical):
    result = estimates.forecast_next_day(spark, typical).toPandas()
    assert rms(result["predicted"] - result["temperature"]) < rms(
        result["previous"] - result["temperature"]
    )
    cutoff_day = sorted(result["day"])[len(result) // 2]
    perturbed_df = with_temperature_outliers(
        read_observations(spark, typical), f"try_cast(DATE AS date) >= '{cutoff_day}'"
    )
    rerun = predictions.forecast_next_day(timed_rows(perturbed_df)).toPandas()
    joined = result[result["day"] <= cutoff_day].merge(rerun, on=["lat", "lon", "day"])
    np.testing.assert_allclose(joined["predicted_x"], joined["predicted_y"])


@pytest.mark.parametrize(
    "query",
    [
        estimates.impute_temperatures,
        estimates.predict_unmeasured_locations,
        estimates.forecast_next_day,
    ],
)
def test_predictions_for_edge_case_rows_are_finite(spark, awkward, query):
    predicted = query(spark, awkward).toPandas()["predicted"]
    assert len(predicted) and np.isfinite(predicted).all()


@pytest.mark.parametrize("can_learn", [False, True])
def test_models_handle_minimal_or_empty_training_data(spark, can_learn):
    features = {"HourlyDewPointTemperature": "1e300", "HourlyRelativeHumidity": "0"}
    rows = [
        make_observation(f"2023-01-0{day}T00:00:00", 50, **features) for day in (1, 2)
    ]
    if can_learn:
        rows += [
            make_observation(
                f"2022-01-0{day}T00:00:00", 40, at=("40.50", "-74"), **features
            )
            for day in (1, 2)
        ]
    df = create_df(spark, rows)
    for model in (predictions.impute_temperatures, predictions.predict_locations):
        assert {row.predicted is not None for row in model(df).collect()} == {can_learn}
    assert predictions.forecast_next_day(timed_rows(df)).first().predicted == 50


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recovers_injected_anomaly_patterns(spark):
    warming = np.repeat([-1.0, 0.0, 1.0], 12) * math.sqrt(1.5)
    dipole = np.repeat([1.0, -2.0, 1.0], 12) / math.sqrt(2)
    rows = [
        (
            2,
            lon,
            month,
            50 + n % 12 + 3 * warming[n] + math.copysign(1, lon) * dipole[n],
        )
        for lon in range(-95, 96, 10)
        for n, month in enumerate(MONTHS)
    ]
    maps, indexes = (
        df.toPandas()
        for df in patterns.anomaly_patterns(create_monthly_df(spark, rows))
    )
    assert list(indexes.groupby("pattern")["explained"].first()) == pytest.approx(
        [0.9, 0.1]
    )
    np.testing.assert_allclose(
        indexes.query("pattern == 1")["value"], warming, atol=1e-9
    )
    np.testing.assert_allclose(maps.query("pattern == 1")["value"], 3)
    dipole_map = maps.query("pattern == 2")
    assert abs(
        (dipole_map["value"] * np.sign(dipole_map["x"])).mean()
    ) == pytest.approx(1)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_detects_injected_station_shifts_and_ignores_regional_weather(spark):
    rng = random.Random(5)
    weather = [
        50 + 20 * math.sin(n / 2) + rng.gauss(0, 4) + 9 * (n >= 18) for n in range(36)
    ]
    shifts = {"0": {12: 4}, "1": {8: -5, 27: -4}, "alone": {12: 9}}
    locations = {
        str(n): (30 + n / 10, 179.5 if n % 2 else -179.5) for n in range(9)
    } | {"alone": (0, 0)}
    rows = [
        make_observation(
            dt.datetime.fromisoformat(f"{month}-15"), value, at=coords, station=station
        )
        for station, coords in locations.items()
        for n, month in enumerate(MONTHS)
        if station in shifts or rng.random() < 0.8
        for shift in [
            sum(size for start, size in shifts.get(station, {}).items() if n >= start)
        ]
        for value in [weather[n] + coords[0] * 10 % 7 + shift + rng.gauss(0, 0.3)]
    ]
    result = breakpoints.homogenize(timed_rows(create_df(spark, rows))).toPandas()
    assert len(result) == len(rows)
    detected = (
        result.dropna(subset="shift").set_index(["station", "month"])["shift"].to_dict()
    )
    expected = {("0", MONTHS[12]): 4, ("1", MONTHS[8]): -5, ("1", MONTHS[27]): -4}
    assert detected == pytest.approx(expected, abs=0.6)
    assert set(result.query("not tested")["station"]) == {"alone"}
    assert (
        result.query("station == '1'").sort_values("month")["adjusted"] - weather
    ).std() < 0.5


def test_detected_breakpoints_coincide_with_station_relocations(spark, larger):
    detected = (
        estimates.station_breakpoints(spark, larger).dropna(subset="shift").collect()
    )
    moves = (
        quality.station_location_history(spark, larger).where("version > 1").collect()
    )
    has_matching_move = [
        any(
            move.station == row.station
            and abs(move.valid_from - dt.datetime.fromisoformat(f"{row.month}-15")).days
            < 200
            for move in moves
        )
        for row in detected
    ]
    assert sum(has_matching_move) >= max(3, 0.7 * len(detected))


def test_detects_random_shifts_in_dense_and_sparse_networks(spark):
    rng, rows, expected = random.Random(20), [], {}
    for network in range(12):
        weather = [rng.gauss(50, 10) for _ in MONTHS]
        spacing = (0.2, 4.0)[network % 2]
        for member in range(4):
            station = f"{network}-{member}"
            coords = (
                18 + member // 2 * spacing,
                30 * network - 172 + member % 2 * spacing,
            )
            start = rng.randrange(6, 30)
            size = rng.choice([-1, 1]) * rng.uniform(2, 5)
            if member == network % 4:
                expected[station, MONTHS[start]] = size
            for n, month in enumerate(MONTHS):
                shift = size * (member == network % 4 and n >= start)
                value = weather[n] + shift + rng.gauss(0, 0.3)
                rows.append(
                    make_observation(
                        f"{month}-15T00:00:00", value, at=coords, station=station
                    )
                )
    result = breakpoints.homogenize(timed_rows(create_df(spark, rows))).toPandas()
    assert result["tested"].all() and set(result["tile_degrees"]) == {2.5, 10}
    detected = (
        result.dropna(subset="shift").set_index(["station", "month"])["shift"].to_dict()
    )
    assert detected == pytest.approx(expected, abs=0.6)


def test_anomaly_patterns_are_finite(spark, tables):
    values = estimates.anomaly_patterns(spark, tables).toPandas()["value"]
    assert len(values) and np.isfinite(values).all()


def test_station_has_adjusted_series_if_and_only_if_tested(spark, tables):
    result = estimates.station_breakpoints(spark, tables).toPandas()
    assert (
        len(result)
        and (np.isfinite(result["adjusted"].astype(float)) == result["tested"]).all()
    )
