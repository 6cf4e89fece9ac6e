WITH observed AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER w) AS gap, lead(t) OVER w AS next_t
    FROM (SELECT lat, lon, hour_start, avg(temperature) AS t, count(*) AS n FROM readings GROUP BY ALL)
    WINDOW w AS (PARTITION BY lat, lon ORDER BY hour_start))
SELECT lat, lon, hour_start, snapped(t) AS temperature, n
FROM (SELECT lat, lon, hour_start, t, n FROM observed
      UNION ALL
      SELECT lat, lon, hour_start + to_hours(step), t + (next_t - t) * step / gap, 0
      FROM (SELECT *, unnest(range(1, gap)) AS step FROM observed WHERE gap <= 6))
