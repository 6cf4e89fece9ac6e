SELECT lat, lon, month, n, n_calm, snapped(u) AS east, snapped(v) AS north,
       sqrt(east * east + north * north) AS speed,
       IF(speed > 0, (degrees(atan2(-east, -north)) + 360) % 360, NULL) AS direction
FROM (SELECT lat, lon, month, count(*) AS n, count(*) FILTER (s = 0) AS n_calm,
             avg(IF(s = 0, 0, -s * sin(radians(d)))) AS u, avg(IF(s = 0, 0, -s * cos(radians(d)))) AS v
      FROM (SELECT *, wind_speed AS s, number_in(HourlyWindDirection) AS d FROM timed)
      WHERE s = 0 OR (s > 0 AND d BETWEEN 0 AND 360) GROUP BY ALL)
