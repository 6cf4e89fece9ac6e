SELECT file_year, strftime(obs_time, '%Y-%m') AS month, count(*) AS n_rows FROM data_rows GROUP BY ALL
