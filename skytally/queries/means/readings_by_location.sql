SELECT lat, lon,
       row_number() OVER (PARTITION BY lat, lon
                          ORDER BY "DATE" NULLS FIRST, HourlyDryBulbTemperature NULLS FIRST,
                                   HourlyWindSpeed NULLS FIRST) - 1 AS pos,
       count(*) OVER (PARTITION BY lat, lon) AS n_readings,
       "DATE" AS date_text, HourlyDryBulbTemperature AS temperature_text, HourlyWindSpeed AS wind_text
FROM data_rows
