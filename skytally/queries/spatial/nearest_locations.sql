SELECT a.lat, a.lon,
       row_number() OVER (PARTITION BY a.lat, a.lon
                          ORDER BY round(km_to_b(a) * 1000), b.lat, b.lon)::INT AS place,
       b.lat AS other_lat, b.lon AS other_lon, km_to_b(a) AS distance_km
FROM places a JOIN places b ON a.lat <> b.lat OR a.lon <> b.lon
QUALIFY place <= 5
