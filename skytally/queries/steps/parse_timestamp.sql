SELECT regexp_replace("DATE", '[0-9]', '9', 'g') AS spelling, count(*) AS n_rows,
       count(obs_time) AS n_times, min(obs_time) AS first_time, max(obs_time) AS last_time
FROM data_rows GROUP BY ALL
