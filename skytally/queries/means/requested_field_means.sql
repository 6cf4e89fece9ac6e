SELECT request_id, field, lat, lon, year, n_months, snapped(value) AS value
FROM (SELECT field, lat, lon, month[:4]::INT AS year, count(*) AS n_months, avg(value) AS value
      FROM field_monthly WHERE value IS NOT NULL GROUP BY ALL)
JOIN selections USING (field)
