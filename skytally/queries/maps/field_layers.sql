SELECT field,
       row_number() OVER (PARTITION BY field ORDER BY lat NULLS FIRST, lon NULLS FIRST) - 1 AS pos,
       lat, lon, snapped(value) AS value
FROM (SELECT field, lat, lon, avg(value) AS value FROM field_monthly GROUP BY ALL)
