SELECT *, IF(n_years > 1, snapped(temperature - normal), NULL) AS anomaly
FROM (SELECT lat, lon, month, temperature, (count(*) OVER w)::INT AS n_years,
             avg(temperature) OVER w AS normal
      FROM monthly WINDOW w AS (PARTITION BY lat, lon, month[6:]))
