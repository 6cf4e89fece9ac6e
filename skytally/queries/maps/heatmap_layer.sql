SELECT field, lat, lon, field || ' Heatmap' AS title, number_in(lon) AS x, number_in(lat) AS y, value,
       min(value) OVER layer AS lo, max(value) OVER layer AS hi,
       scale_of(value) AS scaled, color_of(value) AS color_index
FROM (SELECT field, lat, lon, avg(value) AS value FROM field_monthly
      WHERE field IN ('HourlyDryBulbTemperature', 'HourlyWindSpeed') GROUP BY ALL)
WINDOW layer AS (PARTITION BY field)
