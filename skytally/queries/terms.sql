-- The terms that the DuckDB twins of the queries share. They are written for plainness, not speed.

CREATE MACRO trimmed(txt) AS
regexp_replace(txt, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g');

CREATE MACRO number_in(txt) AS
CASE WHEN regexp_full_match(trimmed(txt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(trimmed(txt) AS DOUBLE))
     THEN try_cast(trimmed(txt) AS DOUBLE) END;

CREATE MACRO time_in(txt) AS
CASE WHEN regexp_full_match(txt, '\d{4}-\d\d?-\d\d?T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
          AND txt NOT LIKE '0000%'
     THEN try_strptime(txt, '%Y-%m-%dT%H:%M:%S') END;

CREATE MACRO snapped(val) AS
CASE WHEN abs(val) <= 1e-9 THEN 0 ELSE val END;

CREATE MACRO scale_of(val) AS
CASE WHEN val IS NULL THEN NULL WHEN hi - lo < 1e-9 THEN 0 ELSE (val - lo) / (hi - lo) END;

CREATE MACRO color_of(val) AS
CASE WHEN val IS NOT NULL THEN least(floor(256 * scale_of(val) + 1e-9), 255)::INT END;

-- The distance in km from a row's x and y to those of the row named b.
CREATE MACRO km_to_b(here) AS
2 * 6371 * asin(least(1, sqrt(pow(sin(radians(here.y - b.y) / 2), 2)
    + cos(radians(here.y)) * cos(radians(b.y)) * pow(sin(radians(here.x - b.x) / 2), 2))));

-- A CSV line's cells, or null if it is blank or malformed.
CREATE MACRO cells_of(txt) AS
CASE WHEN txt <> '' AND regexp_full_match(',' || txt, '(,("([^"]|"")*"|[^",]*))+')
     THEN [nullif(IF(c LIKE '"%', replace(c[2:-2], '""', '"'), c), '')
           FOR c IN regexp_extract_all(',' || txt, ',("(?:[^"]|"")*"|[^",]*)', 1)] END;

CREATE VIEW layout AS
SELECT field, (row_number() OVER () - 1)::INT AS column_index
FROM (SELECT column_name AS field FROM (DESCRIBE observations) LIMIT 125);

CREATE VIEW data_rows AS
SELECT *, LATITUDE AS lat, LONGITUDE AS lon, time_in("DATE") AS obs_time,
       number_in(HourlyDryBulbTemperature) AS temperature, number_in(HourlyWindSpeed) AS wind_speed
FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE';

CREATE VIEW timed AS
SELECT *, strftime(obs_time, '%Y-%m') AS month, obs_time::DATE AS day,
       date_trunc('hour', obs_time) AS hour_start
FROM data_rows WHERE obs_time IS NOT NULL;

CREATE VIEW readings AS
SELECT * FROM timed WHERE temperature IS NOT NULL;

CREATE VIEW monthly AS
SELECT lat, lon, month, avg(temperature) AS temperature, count(*) AS n FROM readings GROUP BY ALL;

CREATE VIEW places AS
SELECT lat, lon, number_in(lon) AS x, number_in(lat) AS y
FROM (SELECT DISTINCT lat, lon FROM data_rows) WHERE abs(x) <= 180 AND abs(y) <= 90;

CREATE VIEW mapped_monthly AS
SELECT * FROM monthly JOIN places USING (lat, lon);

CREATE VIEW mapped_means AS
SELECT lat, lon, x, y, avg(temperature) AS value FROM mapped_monthly GROUP BY ALL;

CREATE VIEW field_monthly AS
SELECT field, lat, lon, month, avg(number_in(cell)) AS value
FROM (SELECT lat, lon, month, COLUMNS('^Hourly') FROM timed)
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS('^Hourly')))
GROUP BY ALL;

CREATE VIEW selections AS
SELECT DISTINCT request_id, field, column_index
FROM (SELECT request_id, unnest(patterns) AS piece FROM field_requests)
JOIN layout ON field LIKE 'Hourly%' AND strlen(piece) = length(piece)
           AND contains(lower(field), lower(piece));

CREATE VIEW page_rows AS
SELECT *, unnest(trs) AS tr, generate_subscripts(trs, 1) - 1 AS pos
FROM (SELECT page_id, year, url,
             row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS age,
             regexp_split_to_array(
                 regexp_extract(html, '(?is)<table\b.*?(</table|$)'), '(?i)<tr\b[^>]*>')[2:] AS trs
      FROM listing_pages WHERE status = 200 AND html IS NOT NULL);

CREATE VIEW csv_entries AS
SELECT *, trimmed(tds[1]) AS name, coalesce(trimmed(tds[2]), '') AS stamp
FROM (SELECT *, [regexp_replace(td, '<[^>]*>', '', 'g')
                 FOR td IN regexp_extract_all(tr, '(?is)<td\b.*?</td>')] AS tds FROM page_rows)
WHERE name LIKE '%.csv';

CREATE VIEW checked_files AS
SELECT url, year, lines,
       CASE WHEN status IS DISTINCT FROM 200 OR content IS NULL THEN 'failed'
            WHEN url NOT LIKE '%.csv' THEN 'not_csv'
            WHEN octet_length(content) = 0 THEN 'empty'
            WHEN cells_of(lines[1]) = (SELECT list(field ORDER BY column_index) FROM layout) THEN 'ok'
            ELSE 'bad_header' END AS verdict
FROM (SELECT *, regexp_split_to_array(
                    regexp_replace(decode(content, 'replace'), '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines
      FROM station_files);

CREATE VIEW file_lines AS
SELECT url, year, cells_of(line) AS cells
FROM (SELECT url, year, unnest(lines[2:]) AS line FROM checked_files WHERE verdict = 'ok')
WHERE line <> '';

CREATE VIEW file_rows AS
SELECT *, cells[3] AS lat, cells[4] AS lon, time_in(cells[2]) AS obs_time,
       number_in(cells[11]) AS temperature
FROM file_lines WHERE cells IS NOT NULL AND cells[3] IS DISTINCT FROM 'LATITUDE';

CREATE VIEW averages_items AS
SELECT run_id, line_no, lat, lon, month_pos, generate_subscripts(items, 1) - 1 AS field_pos,
       regexp_replace(unnest(items), '^np\.float(?:32|64)\((.*)\)$', '\1') AS item
FROM (SELECT *, generate_subscripts(lists, 1) - 1 AS month_pos, split(unnest(lists), ', ') AS items
      FROM (SELECT run_id, line_no, nullif(parts.lat, '') AS lat, nullif(parts.lon, '') AS lon,
                   split(parts.body, '], [') AS lists
            FROM (SELECT *, regexp_extract(line, '^\(''([^''\\]*)'', ''([^''\\]*)'', \[\[(.*)\]\]\)$',
                                           ['lat', 'lon', 'body']) AS parts
                  FROM averages_lines)));

CREATE VIEW averages_values AS
SELECT run_id, line_no, month_pos::INT AS month_pos, field_pos::INT AS field_pos, lat, lon,
       number_in(item) AS value
FROM averages_items
QUALIFY bool_and(item = 'nan' OR (value IS NOT NULL AND item = trimmed(item)))
        OVER (PARTITION BY run_id, line_no);
