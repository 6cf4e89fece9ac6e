SELECT STATION AS station, month, rule, count(excess) AS n_checked,
       count(*) FILTER (excess > 0) AS n_broken, max(excess) AS worst
FROM (SELECT STATION, month,
             unnest(['dew_point_above_temperature', 'wet_bulb_above_temperature',
                     'wind_above_gust']) AS rule,
             unnest([number_in(HourlyDewPointTemperature) - temperature,
                     number_in(HourlyWetBulbTemperature) - temperature,
                     wind_speed - number_in(HourlyWindGustSpeed)]) AS excess
      FROM timed)
GROUP BY ALL HAVING n_broken > 0
