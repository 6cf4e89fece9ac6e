WITH points AS (
    SELECT run_id, line_no, ['HourlyDryBulbTemperature', 'HourlyWindSpeed'][field_pos + 1] AS field,
           number_in(lon) AS x, number_in(lat) AS y, avg(value) AS value
    FROM averages_values WHERE field_pos < 2 GROUP BY ALL)
SELECT run_id, line_no, field, field || ' Heatmap' AS title, x, y, value,
       min(value) OVER layer AS lo, max(value) OVER layer AS hi,
       scale_of(value) AS scaled, color_of(value) AS color_index
FROM points WINDOW layer AS (PARTITION BY run_id, field)
