SELECT field, cell, count(*) AS n, number_in(cell) AS value
FROM (SELECT COLUMNS('^Hourly') FROM data_rows)
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS('^Hourly')))
GROUP BY field, cell
