SELECT year, lat, lon,
       (row_number() OVER (PARTITION BY year, lat, lon ORDER BY month) - 1)::INT AS pos, temperature
FROM (SELECT year, lat, lon, date_trunc('month', obs_time) AS month, avg(temperature) AS temperature
      FROM file_rows
      WHERE obs_time IS NOT NULL AND NOT regexp_matches(concat(lat, lon), '[''\\]')
      GROUP BY ALL)
