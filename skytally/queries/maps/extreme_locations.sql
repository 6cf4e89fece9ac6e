SELECT month, side,
       row_number() OVER (PARTITION BY month, side
                          ORDER BY direction * round(temperature, 9), lat NULLS FIRST,
                                   lon NULLS FIRST)::INT AS place,
       lat, lon, temperature, n
FROM (SELECT *, unnest(['warmest', 'coldest']) AS side, unnest([-1, 1]) AS direction FROM monthly)
QUALIFY place <= 10
