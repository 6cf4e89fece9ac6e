WITH points AS (
    SELECT STATION AS station, obs_time, lat, lon FROM timed
    QUALIFY row_number() OVER (PARTITION BY STATION, obs_time
                               ORDER BY lat DESC NULLS LAST, lon DESC NULLS LAST) = 1),
marked AS (
    SELECT *, row_number() OVER w = 1 OR lag(lat) OVER w IS DISTINCT FROM lat
              OR lag(lon) OVER w IS DISTINCT FROM lon AS moved
    FROM points WINDOW w AS (PARTITION BY station ORDER BY obs_time))
SELECT station, version, lat, lon, min(obs_time) AS valid_from,
       lead(min(obs_time)) OVER (PARTITION BY station ORDER BY version) AS valid_to,
       count(*) AS n_times
FROM (SELECT *, (count_if(moved) OVER (PARTITION BY station ORDER BY obs_time))::INT AS version
      FROM marked)
GROUP BY station, version, lat, lon
