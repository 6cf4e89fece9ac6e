WITH cells AS (
    SELECT month, least(floor(y / 5), 17) AS r, least(floor(x / 5), 35) AS c, count(*) AS n,
           avg(temperature) AS value
    FROM mapped_monthly GROUP BY ALL)
SELECT month, area, count(*) AS n_cells, sum(n)::BIGINT AS n_locations,
       sum(value * weight) / sum(weight) AS temperature
FROM (SELECT *, cos(radians(5 * r + 2.5)) AS weight,
             unnest([IF(r >= 0, 'north', 'south'), 'globe']) AS area FROM cells)
GROUP BY ALL
