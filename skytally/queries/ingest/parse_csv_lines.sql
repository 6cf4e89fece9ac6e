SELECT file_id, line_no,
       CASE WHEN coalesce(line, '') = '' THEN 'blank' WHEN cells IS NULL THEN 'malformed'
            WHEN cells[3] = 'LATITUDE' THEN 'header' ELSE 'data' END AS kind,
       len(cells)::INT AS n_cells, cells[1] AS station, cells[2] AS date_text, cells[3] AS lat,
       cells[4] AS lon, cells[6] AS name, cells[11] AS temperature_text, cells[115] AS rem,
       cells[125] AS wind_change_date
FROM (SELECT DISTINCT file_id, line_no, line, cells_of(line) AS cells FROM csv_lines)
