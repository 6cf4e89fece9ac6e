SELECT cell_size, floor(x / cell_size)::INT AS cell_x, floor(y / cell_size)::INT AS cell_y,
       count(*) AS n_locations, avg(value) AS value, min(value) AS low, max(value) AS high
FROM (SELECT *, unnest([1, 4, 16]) AS cell_size FROM mapped_means) GROUP BY ALL
