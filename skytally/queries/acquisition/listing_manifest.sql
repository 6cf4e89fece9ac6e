SELECT page_id, pos::INT AS pos, year, name, url || name AS file_url,
       pos >= 2 AND pos < len(trs) - 2 AS in_trim
FROM csv_entries
