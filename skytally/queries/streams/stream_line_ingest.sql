SELECT file_id, line_no,
       CASE WHEN cells IS NULL THEN 'malformed' WHEN obs_time IS NULL THEN 'bad_time'
            ELSE 'stored' END AS outcome,
       kept[1] AS station, obs_time, kept[3] AS lat, kept[4] AS lon, number_in(kept[11]) AS temperature
FROM (SELECT *, time_in(cells[2]) AS obs_time, IF(obs_time IS NULL, NULL, cells) AS kept
      FROM (SELECT DISTINCT file_id, line_no, cells_of(line) AS cells FROM csv_lines WHERE line <> ''))
WHERE cells[3] IS DISTINCT FROM 'LATITUDE'
