WITH counts AS (
    SELECT field, count(number_in(cell)) AS n
    FROM (SELECT COLUMNS('^Hourly') FROM data_rows) UNPIVOT (cell FOR field IN (COLUMNS('^Hourly')))
    GROUP BY field)
SELECT request_id, field,
       IF(field IS NULL, NULL,
          row_number() OVER (PARTITION BY request_id ORDER BY column_index) - 1)::INT AS pos,
       column_index, IF(field IS NULL, NULL, coalesce(n, 0)) AS n_numbers
FROM field_requests LEFT JOIN selections USING (request_id) LEFT JOIN counts USING (field)
