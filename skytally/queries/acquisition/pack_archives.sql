SELECT regexp_extract(url, '(?s).*/') AS folder_url, regexp_extract(url, '[^/]*$') AS member,
       ((row_number() OVER (PARTITION BY folder_url ORDER BY member) - 1) // 10)::INT AS shard,
       octet_length(content) AS size, sha256(content) AS sha256
FROM station_files WHERE status = 200 AND content IS NOT NULL AND url LIKE '%.csv'
