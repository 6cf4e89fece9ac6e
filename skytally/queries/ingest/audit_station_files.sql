WITH tallies AS (
    SELECT url, cells IS NULL AS malformed, cells[3] = 'LATITUDE' AS is_header, NULL AS has_time,
           NULL AS ragged
    FROM file_lines
    UNION ALL
    SELECT url, NULL, NULL, obs_time IS NOT NULL, len(cells) <> 125 FROM file_rows)
SELECT url, verdict,
       IF(verdict = 'ok', count(*) FILTER (malformed), NULL) AS n_malformed,
       IF(verdict = 'ok', count(*) FILTER (is_header), NULL) AS n_headers,
       IF(verdict = 'ok', count(*) FILTER (NOT has_time), NULL) AS n_bad_time,
       IF(verdict = 'ok', count(*) FILTER (has_time), NULL) AS n_timed,
       IF(verdict = 'ok', count(*) FILTER (ragged), NULL) AS n_ragged
FROM checked_files LEFT JOIN tallies USING (url) GROUP BY url, verdict
