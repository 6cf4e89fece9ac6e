"""Temperature models for imputation, spatial prediction and next-day forecasting.

Each model is a ridge regression on physically motivated features. It is fitted by MLlib and
applied as a plain column expression.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.cells import clamp, number, evaluate_once
from skytally.functions.times import calendar_month, to_day
from skytally.layout import DEW_POINT, HUMIDITY, LOCATION_COLUMNS
from skytally.operators.heatmaps import filter_mappable
from skytally.operators.means import aggregate_by_day, aggregate_by_month
from skytally.operators.readings import timed_rows
from skytally.session import run_concurrently
from skytally.storage.scratch import checkpoint_reliably


class ClampLimits(NamedTuple):
    """Ranges to which model inputs are clamped, so that extreme outliers don't distort a fit.

    Readings in the output are never clamped.
    """

    temperature: tuple[float, float] = (-200.0, 200.0)
    humidity: tuple[float, float] = (1.0, 100.0)
    elevation: tuple[float, float] = (-500.0, 9000.0)


def fit_linear(examples: DataFrame, features: Sequence[str], ridge: float) -> Column:
    """Fit a weighted ridge regression of ``label`` on SQL expressions and return the prediction."""
    vector = array_to_vector(F.expr(f"array({', '.join(features)})"))
    regression = LinearRegression(solver="normal", regParam=ridge, weightCol="weight")
    model = regression.fit(examples.select(vector.alias("features"), "label", "weight"))
    terms = [
        f"double('{coef}') * ({feature})"
        for coef, feature in zip(model.coefficients, features)
    ]
    return F.expr(" + ".join(terms)) + model.intercept


def impute_temperatures(
    observations: DataFrame,
    first_test_year: int = 2023,
    limits: ClampLimits = ClampLimits(),
) -> DataFrame:
    """Predict temperature from dew point and humidity for rows in ``first_test_year`` or later.

    By the Magnus formula, temperature is close to a polynomial in the dew point and the logarithm
    of humidity. Earlier rows are aggregated into one weighted training example per pair of inputs.
    """
    inputs = F.struct(
        number(DEW_POINT).alias("dew_point"), number(HUMIDITY).alias("humidity")
    )
    rows = (
        timed_rows(observations, DEW_POINT, HUMIDITY)
        .withColumn("inputs", evaluate_once(inputs))
        .select("station", "obs_time", "inputs.*", "temperature")
        .dropna(subset=["dew_point", "humidity"])
    )
    feature_columns = {
        "dew": clamp("dew_point", *limits.temperature),
        "dry": -F.log(clamp("humidity", *limits.humidity) / 100),
    }
    is_test = F.year(to_day("obs_time")) >= first_test_year
    training_set = checkpoint_reliably(
        rows.filter(~is_test)
        .groupBy("dew_point", "humidity")
        .agg(
            F.avg(clamp("temperature", *limits.temperature)).alias("label"),
            F.count("temperature").alias("weight"),
        )
        .filter("weight > 0")
        .withColumns(feature_columns)
    )
    predicted = F.lit(None).cast("double")
    if not training_set.isEmpty():
        predicted = fit_linear(
            training_set, ["dew", "dry", "dew * dry", "dry * dry"], ridge=1e-4
        )
    test_set = rows.filter(is_test).withColumns(feature_columns)
    return test_set.select(*rows.columns, predicted.alias("predicted"))


def predict_locations(
    observations: DataFrame, folds: int = 5, limits: ClampLimits = ClampLimits()
) -> DataFrame:
    """Predict each monthly mean from position, elevation and month, using cross-validation.

    Locations are split into folds and each fold is predicted by a model trained on the others, so
    ``predicted`` shows how the model would perform at a location without a station.
    """
    monthly = aggregate_by_month(
        timed_rows(observations, "ELEVATION"),
        LOCATION_COLUMNS,
        F.avg("temperature").alias("temperature"),
        F.max(number("ELEVATION")).alias("elevation"),
    ).withColumn(
        "elevation", F.max("elevation").over(Window.partitionBy(*LOCATION_COLUMNS))
    )
    examples = checkpoint_reliably(
        filter_mappable(monthly.dropna(subset="temperature")).withColumns(
            {
                "label": clamp("temperature", *limits.temperature),
                "weight": F.lit(1.0),
                "north": F.col("y") / 90,
                "height": F.coalesce(clamp("elevation", *limits.elevation), F.lit(0.0)),
                "phase": F.radians(calendar_month("month") * 30),
            }
        )
    )
    features = [
        "abs(north)",
        "north * north",
        "height",
        "double(elevation IS NULL)",
        *(f"cos(radians(y)) * {trig_fn}(radians(x))" for trig_fn in ("cos", "sin")),
        # The seasonal cycle is stronger towards the poles and reversed in the southern hemisphere.
        *(
            f"{amplitude} * {trig_fn}(phase)"
            for amplitude in ("north", "sign(north)")
            for trig_fn in ("cos", "sin")
        ),
    ]
    fold, fold_ids = _assign_folds(examples, folds)
    predicted = F.lit(None).cast("double")
    if len(fold_ids) > 1:
        training_sets = [examples.filter(fold != held_out) for held_out in fold_ids]
        models = run_concurrently(
            examples.sparkSession,
            lambda df: fit_linear(df, features, 0.1),
            training_sets,
        )
        predicted = F.coalesce(
            *[
                F.when(fold == fold_id, model)
                for fold_id, model in zip(fold_ids, models)
            ]
        )
    return examples.select(
        *LOCATION_COLUMNS,
        "month",
        "temperature",
        "elevation",
        predicted.alias("predicted"),
    )


def _assign_folds(examples: DataFrame, folds: int) -> tuple[Column, list[int]]:
    """Return the fold assignment column and the IDs of the non-empty folds.

    Hashing numeric coordinates keeps differently formatted copies of a point in the same fold,
    which prevents data leakage.
    """
    fold = F.pmod(F.xxhash64("x", "y"), F.lit(folds))
    fold_ids = [row[0] for row in examples.select(fold).distinct().collect()]
    if len(fold_ids) == 1:
        min_location = examples.agg(F.min(F.struct(*LOCATION_COLUMNS))).first()[0]
        fold = (
            (F.col("lat") == min_location.lat) & (F.col("lon") == min_location.lon)
        ).cast("int")
        fold_ids = [row[0] for row in examples.select(fold).distinct().collect()]
    return fold, fold_ids


def forecast_next_day(
    rows: DataFrame, first_test_year: int = 2023, limits: ClampLimits = ClampLimits()
) -> DataFrame:
    """Forecast daily means from ``first_test_year`` on, where the previous day also has a mean.

    The baseline is the previous day's mean, shrunk slightly towards the trailing 7-day mean. A
    residual model is trained on earlier years, using the difference from that 7-day mean, the
    latest day-to-day change and the previous day's intraday profile.
    """
    daily = aggregate_by_day(
        rows.withColumn("reading", clamp("temperature", *limits.temperature)),
        LOCATION_COLUMNS,
        F.avg("temperature").alias("temperature"),
        F.avg("reading").alias("mean"),
        F.expr(
            "avg(IF(hour(obs_time) >= 18, reading, NULL)) - avg(reading) AS evening"
        ),
        F.expr("avg(IF(hour(obs_time) < 6, reading, NULL)) - avg(reading) AS night"),
        F.expr("(min(reading) + max(reading)) / 2 - avg(reading) AS lopsided"),
    ).dropna(subset="temperature")
    day_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy("day_no")
    previous_mean = F.lag("mean").over(day_window)
    lag_features = {
        "pull": F.avg("mean").over(day_window.rangeBetween(-7, -1)) - previous_mean,
        "fall": F.avg("mean").over(day_window.rangeBetween(-2, -2)) - previous_mean,
        **{
            name: F.lag(name).over(day_window)
            for name in ("evening", "night", "lopsided")
        },
    }
    examples = checkpoint_reliably(
        daily.withColumn("day_no", F.unix_date("day"))
        .select(
            *LOCATION_COLUMNS,
            "day",
            "temperature",
            "mean",
            F.max("temperature")
            .over(day_window.rangeBetween(-1, -1))
            .alias("previous"),
            (previous_mean + 0.1 * lag_features["pull"]).alias("start"),
            *[
                F.coalesce(value, F.lit(0.0)).alias(name)
                for name, value in lag_features.items()
            ],
        )
        .dropna(subset="previous")
    )
    is_test = F.year("day") >= first_test_year
    training_set = examples.filter(~is_test).selectExpr(
        "*", "mean - start AS label", "1D AS weight"
    )
    predicted = F.col("start")
    if n_examples := training_set.count():
        # Regularisation weakens as the training set grows, so small sets stay near the baseline.
        predicted += fit_linear(
            training_set, list(lag_features), ridge=500 / n_examples
        )
    return examples.filter(is_test).select(
        *LOCATION_COLUMNS,
        "day",
        "temperature",
        "previous",
        predicted.alias("predicted"),
    )
