"""The station file schema and the column names shared across jobs."""

from collections.abc import Iterable

# The 125 columns of a local climatological data file, in file order.
COLUMNS = (
    "STATION",
    "DATE",
    "LATITUDE",
    "LONGITUDE",
    "ELEVATION",
    "NAME",
    "REPORT_TYPE",
    "SOURCE",
    "HourlyAltimeterSetting",
    "HourlyDewPointTemperature",
    "HourlyDryBulbTemperature",
    "HourlyPrecipitation",
    "HourlyPresentWeatherType",
    "HourlyPressureChange",
    "HourlyPressureTendency",
    "HourlyRelativeHumidity",
    "HourlySkyConditions",
    "HourlySeaLevelPressure",
    "HourlyStationPressure",
    "HourlyVisibility",
    "HourlyWetBulbTemperature",
    "HourlyWindDirection",
    "HourlyWindGustSpeed",
    "HourlyWindSpeed",
    "Sunrise",
    "Sunset",
    "DailyAverageDewPointTemperature",
    "DailyAverageDryBulbTemperature",
    "DailyAverageRelativeHumidity",
    "DailyAverageSeaLevelPressure",
    "DailyAverageStationPressure",
    "DailyAverageWetBulbTemperature",
    "DailyAverageWindSpeed",
    "DailyCoolingDegreeDays",
    "DailyDepartureFromNormalAverageTemperature",
    "DailyHeatingDegreeDays",
    "DailyMaximumDryBulbTemperature",
    "DailyMinimumDryBulbTemperature",
    "DailyPeakWindDirection",
    "DailyPeakWindSpeed",
    "DailyPrecipitation",
    "DailySnowDepth",
    "DailySnowfall",
    "DailySustainedWindDirection",
    "DailySustainedWindSpeed",
    "DailyWeather",
    "MonthlyAverageRH",
    "MonthlyDaysWithGT001Precip",
    "MonthlyDaysWithGT010Precip",
    "MonthlyDaysWithGT32Temp",
    "MonthlyDaysWithGT90Temp",
    "MonthlyDaysWithLT0Temp",
    "MonthlyDaysWithLT32Temp",
    "MonthlyDepartureFromNormalAverageTemperature",
    "MonthlyDepartureFromNormalCoolingDegreeDays",
    "MonthlyDepartureFromNormalHeatingDegreeDays",
    "MonthlyDepartureFromNormalMaximumTemperature",
    "MonthlyDepartureFromNormalMinimumTemperature",
    "MonthlyDepartureFromNormalPrecipitation",
    "MonthlyDewpointTemperature",
    "MonthlyGreatestPrecip",
    "MonthlyGreatestPrecipDate",
    "MonthlyGreatestSnowDepth",
    "MonthlyGreatestSnowDepthDate",
    "MonthlyGreatestSnowfall",
    "MonthlyGreatestSnowfallDate",
    "MonthlyMaxSeaLevelPressureValue",
    "MonthlyMaxSeaLevelPressureValueDate",
    "MonthlyMaxSeaLevelPressureValueTime",
    "MonthlyMaximumTemperature",
    "MonthlyMeanTemperature",
    "MonthlyMinSeaLevelPressureValue",
    "MonthlyMinSeaLevelPressureValueDate",
    "MonthlyMinSeaLevelPressureValueTime",
    "MonthlyMinimumTemperature",
    "MonthlySeaLevelPressure",
    "MonthlyStationPressure",
    "MonthlyTotalLiquidPrecipitation",
    "MonthlyTotalSnowfall",
    "MonthlyWetBulb",
    "AWND",
    "CDSD",
    "CLDD",
    "DSNW",
    "HDSD",
    "HTDD",
    "DYTS",
    "DYHF",
    "NormalsCoolingDegreeDay",
    "NormalsHeatingDegreeDay",
    "ShortDurationEndDate005",
    "ShortDurationEndDate010",
    "ShortDurationEndDate015",
    "ShortDurationEndDate020",
    "ShortDurationEndDate030",
    "ShortDurationEndDate045",
    "ShortDurationEndDate060",
    "ShortDurationEndDate080",
    "ShortDurationEndDate100",
    "ShortDurationEndDate120",
    "ShortDurationEndDate150",
    "ShortDurationEndDate180",
    "ShortDurationPrecipitationValue005",
    "ShortDurationPrecipitationValue010",
    "ShortDurationPrecipitationValue015",
    "ShortDurationPrecipitationValue020",
    "ShortDurationPrecipitationValue030",
    "ShortDurationPrecipitationValue045",
    "ShortDurationPrecipitationValue060",
    "ShortDurationPrecipitationValue080",
    "ShortDurationPrecipitationValue100",
    "ShortDurationPrecipitationValue120",
    "ShortDurationPrecipitationValue150",
    "ShortDurationPrecipitationValue180",
    "REM",
    "BackupDirection",
    "BackupDistance",
    "BackupDistanceUnit",
    "BackupElements",
    "BackupElevation",
    "BackupEquipment",
    "BackupLatitude",
    "BackupLongitude",
    "BackupName",
    "WindEquipmentChangeDate",
)

HOURLY_FIELDS = tuple(name for name in COLUMNS if name.startswith("Hourly"))
CODED_FIELDS = ("HourlyPresentWeatherType", "HourlySkyConditions")
TEMPERATURE = "HourlyDryBulbTemperature"
DEW_POINT = "HourlyDewPointTemperature"
HUMIDITY = "HourlyRelativeHumidity"
WIND_SPEED = "HourlyWindSpeed"

# Locations are keyed by the raw coordinate strings: 40.5 and 40.50 are different locations, and
# stations with identical coordinates share one.
LOCATION_COLUMNS = ("lat", "lon")


def match_hourly_fields(patterns: Iterable[str | None]) -> list[str]:
    """Return the hourly fields whose name contains one of the patterns, in schema order.

    Patterns are literal substrings, matched ignoring ASCII case. Raises ValueError if nothing
    matches, because a job would otherwise run to completion and write empty results.
    """
    patterns = list(patterns)
    substrings = [p.lower() for p in patterns if p is not None and p.isascii()]
    fields = [
        name for name in HOURLY_FIELDS if any(p in name.lower() for p in substrings)
    ]
    if not fields:
        raise ValueError(f"no hourly field matches {patterns!r}")
    return fields
