SELECT lat, lon, obs_time, count(*) OVER w AS n, avg(temperature) OVER w AS mean,
       min(temperature) OVER w AS low, max(temperature) OVER w AS high
FROM readings
WINDOW w AS (PARTITION BY lat, lon ORDER BY obs_time RANGE INTERVAL 86399 SECOND PRECEDING)
QUALIFY row_number() OVER (PARTITION BY lat, lon, obs_time) = 1
