SELECT lat, lon, count(*) AS n_months, avg(t) AS temperature, avg(w) AS wind_speed
FROM (SELECT lat, lon, month, avg(temperature) AS t, avg(wind_speed) AS w FROM timed GROUP BY ALL)
GROUP BY ALL
