SELECT lat, lon, "DATE" AS date_text, HourlyDryBulbTemperature FROM data_rows
