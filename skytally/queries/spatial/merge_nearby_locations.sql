WITH RECURSIVE visits AS (SELECT DISTINCT STATION, lat, lon, x, y FROM data_rows JOIN places USING (lat, lon)),
links AS (
    SELECT DISTINCT [a.lat, a.lon] AS here, [b.lat, b.lon] AS there
    FROM visits a JOIN visits b ON a.STATION = b.STATION OR km_to_b(a) <= 15),
reached AS (
    SELECT here, there FROM links
    UNION
    SELECT reached.here, links.there FROM reached JOIN links ON reached.there = links.here)
SELECT here[1] AS lat, here[2] AS lon, min(there)[1] AS site_lat, min(there)[2] AS site_lon,
       count(*) AS n_locations
FROM reached GROUP BY here
