WITH by_hour AS (
    SELECT lat, lon, ['DJF', 'MAM', 'JJA', 'SON'][month(obs_time) % 12 // 3 + 1] AS season,
           hour(obs_time)::INT AS hour, count(*) AS n, avg(temperature) AS t
    FROM readings GROUP BY ALL)
SELECT lat, lon, season, hour, n, t AS temperature, snapped(t - typical) AS departure
FROM (SELECT *, avg(t) OVER (PARTITION BY lat, lon, season) AS typical FROM by_hour)
