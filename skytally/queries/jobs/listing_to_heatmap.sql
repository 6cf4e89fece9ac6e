WITH used AS (
    SELECT listed.year, url, lat, lon, date_trunc('month', obs_time) AS month, temperature
    FROM (SELECT DISTINCT year, url || name AS url FROM csv_entries WHERE age = 1) listed
    JOIN file_rows USING (url) WHERE obs_time IS NOT NULL),
points AS (
    SELECT year, lat, lon, len(list_distinct(flatten(list(urls)))) AS n_files, avg(mean) AS value
    FROM (SELECT year, lat, lon, month, list(DISTINCT url) AS urls, avg(temperature) AS mean
          FROM used GROUP BY ALL)
    GROUP BY ALL)
SELECT *, number_in(lon) AS x, number_in(lat) AS y,
       min(value) OVER layer AS lo, max(value) OVER layer AS hi,
       scale_of(value) AS scaled, color_of(value) AS color_index
FROM points WINDOW layer AS (PARTITION BY year)
