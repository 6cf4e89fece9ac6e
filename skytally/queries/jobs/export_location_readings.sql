WITH quoted AS (
    SELECT year, lat, lon, cells[2] AS date_text, cells[11] AS raw,
           ['''' || replace(replace(coalesce(cell, ''), '\', '\\'), '''', '\''') || ''''
            FOR cell IN [lat, lon, cells[11]]] AS texts
    FROM file_rows)
SELECT year, lat, lon, count(*) AS n_readings,
       '(' || min(texts[1]) || ', ' || min(texts[2]) || ', ['
       || string_agg('[' || texts[3] || ']', ', ' ORDER BY date_text NULLS FIRST, raw NULLS FIRST)
       || '])' AS line
FROM quoted GROUP BY year, lat, lon
