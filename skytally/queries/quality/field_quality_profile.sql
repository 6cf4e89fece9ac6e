WITH classed AS (
    SELECT file_year, field, trimmed(cell) AS txt, number_in(cell) AS value,
           CASE WHEN coalesce(txt, '') = '' THEN 'empty'
                WHEN value IS NOT NULL THEN 'number'
                WHEN regexp_matches(txt, '[0-9.][A-Za-z]$') AND number_in(txt[:-2]) IS NOT NULL
                THEN 'flagged' ELSE 'other' END AS class
    FROM (SELECT file_year, COLUMNS('^Hourly') FROM data_rows)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS('^Hourly'))))
SELECT file_year, field,
       count(*) FILTER (class = 'empty') AS n_empty, count(*) FILTER (class = 'number') AS n_numbers,
       count(*) FILTER (class = 'flagged') AS n_flagged, count(*) FILTER (class = 'other') AS n_other,
       min(value) AS lo, max(value) AS hi,
       first(txt ORDER BY copies DESC, txt) FILTER (class = 'other') AS top_other
FROM (SELECT *, count(*) OVER (PARTITION BY file_year, field, txt) AS copies FROM classed)
GROUP BY ALL
