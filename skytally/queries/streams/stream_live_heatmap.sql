SELECT *, number_in(lon) AS x, number_in(lat) AS y,
       min(value) OVER layer AS lo, max(value) OVER layer AS hi,
       scale_of(value) AS scaled, color_of(value) AS color_index
FROM (SELECT month[:4]::INT AS year, lat, lon, avg(t) AS value
      FROM (SELECT lat, lon, month, avg(temperature) AS t FROM timed GROUP BY ALL) GROUP BY ALL)
WINDOW layer AS (PARTITION BY year)
