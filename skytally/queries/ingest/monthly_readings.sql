SELECT STATION AS station, lat, lon, "DATE" AS date_text, obs_time,
       strftime(obs_time, '%Y-%m') AS month, temperature, wind_speed
FROM data_rows
