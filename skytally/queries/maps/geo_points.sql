SELECT lat, lon, x, y, coalesce(abs(x) <= 180 AND abs(y) <= 90, false) AS mappable, n_stations,
       IF(mappable, count(*) OVER (PARTITION BY x, y), NULL) AS n_spellings
FROM (SELECT lat, lon, number_in(lon) AS x, number_in(lat) AS y, count(DISTINCT STATION) AS n_stations
      FROM data_rows GROUP BY lat, lon)
