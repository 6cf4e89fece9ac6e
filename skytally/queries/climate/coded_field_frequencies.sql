SELECT lat, lon, month, field, code, count(*) AS n, count(*) / min(n_rows) AS share
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(cell, '([A-Z]+):', 1))) AS code
      FROM (SELECT lat, lon, month, HourlySkyConditions, HourlyPresentWeatherType,
                   count(*) OVER (PARTITION BY lat, lon, month) AS n_rows FROM timed)
      UNPIVOT (cell FOR field IN (HourlySkyConditions, HourlyPresentWeatherType)))
GROUP BY ALL
