SELECT file_url,
       CASE WHEN url IS NULL THEN 'absent'
            WHEN status = 200 AND content IS NOT NULL THEN 'ok' ELSE 'failed' END AS outcome,
       status,
       IF(outcome = 'ok', octet_length(content), NULL) AS size,
       IF(outcome = 'ok', sha256(content), NULL) AS sha256
FROM (SELECT DISTINCT url || name AS file_url FROM csv_entries WHERE age = 1)
LEFT JOIN station_files ON url = file_url
