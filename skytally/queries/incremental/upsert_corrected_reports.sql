SELECT STATION AS station, obs_time, kind AS report_type, received_at,
       min(received_at) OVER (PARTITION BY STATION, obs_time, kind) AS first_received_at,
       HourlyDryBulbTemperature AS temperature_text, HourlyWindSpeed AS wind_text
FROM (SELECT *, trimmed(REPORT_TYPE) AS kind FROM timed)
QUALIFY row_number() OVER (PARTITION BY STATION, obs_time, kind
                           ORDER BY received_at DESC, temperature_text DESC NULLS LAST,
                                    wind_text DESC NULLS LAST) = 1
