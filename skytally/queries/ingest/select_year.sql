SELECT file_year AS year, STATION AS station, "DATE" AS date_text, lat, lon,
       HourlyDryBulbTemperature AS temperature_text
FROM data_rows WHERE file_year = 2023
