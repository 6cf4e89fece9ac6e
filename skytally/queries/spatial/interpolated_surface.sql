WITH cells AS (
    SELECT cell_x::INT AS cell_x, cell_y::INT AS cell_y, cell_x / 2 + 0.25 AS x, cell_y / 2 + 0.25 AS y
    FROM (SELECT range AS cell_x, unnest(range(-180, 180)) AS cell_y FROM range(-360, 360))),
sources AS (SELECT *, floor(2 * y)::INT + unnest(range(-4, 5)) AS cell_y FROM mapped_means)
SELECT cell_x, cell_y, count(*) AS n_sources, sum(value / d / d) / sum(1 / d / d) AS value
FROM (SELECT cell_x, cell_y, value, greatest(km_to_b(a), 1) AS d
      FROM cells a JOIN sources b USING (cell_y))
WHERE d <= 150 GROUP BY ALL
