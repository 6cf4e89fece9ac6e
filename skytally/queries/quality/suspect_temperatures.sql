WITH points AS (
    SELECT *,
           IF(obs_time - lag(obs_time) OVER w <= INTERVAL 6 HOUR, lag(t) OVER w, NULL) AS earlier,
           IF(lead(obs_time) OVER w - obs_time <= INTERVAL 6 HOUR, lead(t) OVER w, NULL) AS later
    FROM (SELECT STATION AS station, obs_time, max(temperature) AS t FROM readings GROUP BY ALL)
    WINDOW w AS (PARTITION BY station ORDER BY obs_time))
SELECT station, 'spike' AS kind, obs_time AS first_time, obs_time AS last_time,
       1::BIGINT AS n_points, t AS temperature
FROM points WHERE (t - earlier >= 20 AND t - later >= 20) OR (earlier - t >= 20 AND later - t >= 20)
UNION ALL
SELECT station, 'stuck', min(obs_time), max(obs_time), count(*), t
FROM (SELECT *, count_if(earlier IS DISTINCT FROM t) OVER (PARTITION BY station ORDER BY obs_time) AS run
      FROM points)
GROUP BY station, run, t
HAVING count(*) >= 6 AND max(obs_time) - min(obs_time) >= INTERVAL 12 HOUR
