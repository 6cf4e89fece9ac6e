WITH by_hour AS (
    SELECT STATION AS station, month, day, hour_start, max(inches) AS amount, bool_or(trace) AS trace
    FROM (SELECT *, trimmed(HourlyPrecipitation) = 'T' AS trace,
                 IF(trace, 0, number_in(HourlyPrecipitation)) AS inches FROM timed)
    WHERE inches >= 0 GROUP BY ALL)
SELECT station, month, count(*)::INT AS n_hours, sum(amount) AS total,
       count_if(amount > 0)::INT AS n_wet_hours, count_if(trace AND amount = 0)::INT AS n_trace_hours,
       max(day_total) AS max_day
FROM (SELECT *, sum(amount) OVER (PARTITION BY station, day) AS day_total FROM by_hour) GROUP BY ALL
