WITH daily AS (SELECT lat, lon, day, avg(temperature) AS t FROM readings GROUP BY ALL),
close_pairs AS (
    SELECT a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b
    FROM places a JOIN places b ON (a.lat, a.lon) < (b.lat, b.lon) AND km_to_b(a) <= 50)
SELECT * REPLACE (snapped(bias) AS bias, snapped(correlation) AS correlation)
FROM (SELECT lat_a, lon_a, lat_b, lon_b, count(*) AS n_days, avg(a.t - b.t) AS bias,
             IF(min(a.t) < max(a.t) AND min(b.t) < max(b.t), corr(a.t, b.t), NULL) AS correlation
      FROM close_pairs
      JOIN daily a ON a.lat = lat_a AND a.lon = lon_a
      JOIN daily b ON b.lat = lat_b AND b.lon = lon_b AND b.day = a.day
      GROUP BY ALL)
