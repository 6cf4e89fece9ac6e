SELECT STATION AS station, lat, lon, "DATE" AS date_text, file_year, received_at FROM data_rows
