SELECT STATION AS station, obs_time, received_at, temperature, lat, lon
FROM readings
QUALIFY row_number() OVER (PARTITION BY STATION
                           ORDER BY obs_time DESC, received_at DESC, temperature DESC,
                                    lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
