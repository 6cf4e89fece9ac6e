SELECT lat, lon, month, count(*) AS n_rows, avg(temperature) AS temperature,
       avg(wind_speed) AS wind_speed
FROM timed GROUP BY ALL
