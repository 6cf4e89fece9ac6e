SELECT lat, lon, month, count(*) FILTER (early) AS n_old, count(*) FILTER (NOT early) AS n_new,
       avg(temperature) FILTER (early) AS old_temperature, avg(temperature) AS temperature,
       CASE WHEN n_old = 0 THEN 'inserted' WHEN n_new = 0 THEN 'unchanged' ELSE 'updated' END AS change
FROM (SELECT *, received_at < TIMESTAMP '2023-07-01' AS early FROM timed) GROUP BY lat, lon, month
