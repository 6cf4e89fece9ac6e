SELECT * REPLACE (snapped(change) AS change)
FROM (SELECT a.month[:4]::INT AS year, lat, lon, a.x, a.y, count(*)::INT AS n_months,
             avg(a.temperature - b.temperature) AS change
      FROM mapped_monthly a JOIN mapped_monthly b USING (lat, lon)
      WHERE a.month[6:] = b.month[6:] AND a.month[:4]::INT = b.month[:4]::INT + 1
      GROUP BY ALL)
