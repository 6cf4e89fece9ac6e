SELECT *, sum(heating) OVER w AS heating_to_date, sum(cooling) OVER w AS cooling_to_date
FROM (SELECT lat, lon, month, count(*)::INT AS n_days, sum(greatest(65 - mid, 0)) AS heating,
             sum(greatest(mid - 65, 0)) AS cooling
      FROM (SELECT lat, lon, month, day, (min(temperature) + max(temperature)) / 2 AS mid
            FROM readings GROUP BY ALL)
      GROUP BY ALL)
WINDOW w AS (PARTITION BY lat, lon, month[:4] ORDER BY month)
