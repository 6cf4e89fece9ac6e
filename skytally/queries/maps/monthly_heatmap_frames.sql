SELECT month, lat, lon, x, y, temperature AS value,
       min(temperature) OVER () AS lo, max(temperature) OVER () AS hi,
       scale_of(temperature) AS scaled, color_of(temperature) AS color_index
FROM mapped_monthly
