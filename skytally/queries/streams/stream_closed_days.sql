SELECT STATION AS station, day, count(*) FILTER (on_time) AS n_on_time,
       count(*) FILTER (NOT on_time) AS n_late, min(temperature) FILTER (on_time) AS low,
       max(temperature) FILTER (on_time) AS high, avg(temperature) FILTER (on_time) AS mean
FROM (SELECT *, received_at < day + INTERVAL 72 HOUR AS on_time FROM timed) GROUP BY ALL
