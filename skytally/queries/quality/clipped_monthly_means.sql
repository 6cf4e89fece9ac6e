WITH RECURSIVE steps AS (
    SELECT lat, lon, month, count(*) AS n, list(temperature) AS kept, 0 AS rounds
    FROM readings GROUP BY lat, lon, month
    UNION ALL
    SELECT lat, lon, month, n, [v FOR v IN kept IF abs(v - mean) <= bound] AS fewer, rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-9 AS bound FROM steps)
    WHERE len(fewer) < len(kept))
SELECT lat, lon, month, n, len(kept) AS n_kept, rounds, list_avg(kept) AS temperature
FROM steps QUALIFY rounds = max(rounds) OVER (PARTITION BY lat, lon, month)
