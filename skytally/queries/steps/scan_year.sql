SELECT lat, lon, strftime(obs_time, '%Y-%m') AS month, count(*) AS n_rows,
       avg(temperature) AS temperature
FROM file_rows WHERE year = 2023 AND obs_time IS NOT NULL GROUP BY ALL
