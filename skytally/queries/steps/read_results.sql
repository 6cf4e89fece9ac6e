SELECT run_id, line_no, lat, lon, month_pos, max(value) FILTER (field_pos = 0) AS temperature,
       max(value) FILTER (field_pos = 1) AS wind_speed
FROM averages_values GROUP BY ALL
