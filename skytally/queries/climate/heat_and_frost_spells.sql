WITH marked AS (
    SELECT lat, lon, day, 'heat' AS kind, max(temperature) AS t FROM readings GROUP BY ALL HAVING t >= 90
    UNION ALL
    SELECT lat, lon, day, 'frost', min(temperature) AS t FROM readings GROUP BY ALL HAVING t <= 32)
SELECT lat, lon, kind, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
       IF(kind = 'heat', max(t), min(t)) AS extreme
FROM (SELECT *, day - (row_number() OVER (PARTITION BY lat, lon, kind ORDER BY day))::INT AS spell
      FROM marked)
GROUP BY lat, lon, kind, spell HAVING n_days >= 3
