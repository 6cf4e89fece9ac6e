WITH calendar AS (
    SELECT lat, lon,
           unnest(generate_series(date_trunc('month', min(obs_time)), max(obs_time),
                                  INTERVAL 1 MONTH)) AS start
    FROM timed GROUP BY lat, lon)
SELECT c.lat, c.lon, strftime(start, '%Y-%m') AS month, count(obs_time) AS n_rows,
       (count(DISTINCT day) FILTER (temperature IS NOT NULL))::INT AS n_days,
       (count(DISTINCT hour_start) FILTER (temperature IS NOT NULL))::INT AS n_hours,
       n_hours / (24 * day(last_day(start))) AS coverage
FROM calendar c
LEFT JOIN timed t ON c.lat IS NOT DISTINCT FROM t.lat AND c.lon IS NOT DISTINCT FROM t.lon
                 AND strftime(start, '%Y-%m') = t.month
GROUP BY c.lat, c.lon, start
