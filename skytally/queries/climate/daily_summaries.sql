SELECT lat, lon, day, count(temperature) AS n_temperatures, min(temperature) AS low,
       max(temperature) AS high, avg(temperature) AS mean,
       first(obs_time ORDER BY temperature DESC, obs_time) FILTER (temperature IS NOT NULL) AS high_time,
       avg(wind_speed) AS wind_speed
FROM timed GROUP BY ALL
