SELECT station, obs_time AS last_seen,
       lead(obs_time) OVER (PARTITION BY station ORDER BY obs_time) AS next_seen,
       date_diff('second', last_seen, next_seen) AS seconds
FROM (SELECT DISTINCT STATION AS station, obs_time FROM timed)
QUALIFY seconds > 86400
