SELECT nullif(t.lat, '') AS lat, nullif(t.lon, '') AS lon,
       (row_number() OVER (PARTITION BY t.lat, t.lon ORDER BY month) - 1)::INT AS month_pos,
       avg(temperature) AS temperature, avg(wind_speed) AS wind_speed
FROM timed t WHERE NOT regexp_matches(concat(t.lat, t.lon), '[''\\]')
GROUP BY t.lat, t.lon, month
