SELECT lat, lon, month, avg(temperature) AS plain,
       avg(temperature) FILTER (copy_no = 1) AS without_repeats,
       avg(hour_mean) FILTER (place_in_hour = 1) AS by_hour,
       avg(coalesce(temperature,
                    IF(regexp_matches(txt, '[0-9.]s$'), number_in(txt[:-2]), NULL))) AS with_suspect
FROM (SELECT lat, lon, month, temperature, trimmed(HourlyDryBulbTemperature) AS txt,
             row_number() OVER (PARTITION BY lat, lon, STATION, obs_time, temperature) AS copy_no,
             row_number() OVER (PARTITION BY lat, lon, hour_start) AS place_in_hour,
             avg(temperature) OVER (PARTITION BY lat, lon, hour_start) AS hour_mean
      FROM timed)
GROUP BY ALL
