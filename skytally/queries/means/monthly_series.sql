SELECT lat, lon, list(month ORDER BY month) AS months, list(t ORDER BY month) AS temperatures,
       list(w ORDER BY month) AS wind_speeds
FROM (SELECT lat, lon, month, avg(temperature) AS t, avg(wind_speed) AS w FROM timed GROUP BY ALL)
GROUP BY ALL
