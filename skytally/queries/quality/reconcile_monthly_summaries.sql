SELECT station, month, snapped(c) AS computed, snapped(r) AS reported, snapped(c - r) AS difference,
       n_temperatures
FROM (SELECT STATION AS station, month, avg(temperature) AS c, count(temperature) AS n_temperatures,
             first(figure ORDER BY received_at DESC, figure DESC)
                 FILTER (trimmed(REPORT_TYPE) = 'SOM' AND figure IS NOT NULL) AS r
      FROM (SELECT *, number_in(MonthlyMeanTemperature) AS figure FROM timed) GROUP BY ALL)
WHERE c IS NOT NULL OR r IS NOT NULL
