WITH numbers AS (
    SELECT row_no, lat, lon, field, column_index, number_in(cell) AS value
    FROM (UNPIVOT (SELECT row_number() OVER () AS row_no, lat, lon, COLUMNS('^Hourly') FROM timed)
          ON COLUMNS('^Hourly') INTO NAME field VALUE cell)
    JOIN layout USING (field)
    WHERE value IS NOT NULL
), numbered AS MATERIALIZED (SELECT * FROM numbers)
SELECT a.lat, a.lon, a.field AS field_a, b.field AS field_b, count(*) AS n,
       IF(abs(avg(a.value)) <= 1e-9, 0, avg(a.value)) AS mean_a,
       IF(abs(avg(b.value)) <= 1e-9, 0, avg(b.value)) AS mean_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM numbered a JOIN numbered b ON a.row_no = b.row_no AND a.column_index < b.column_index
GROUP BY ALL
