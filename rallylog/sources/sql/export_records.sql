-- The records of the CSV exports, with their first four fields and their width.
WITH lines AS (
    SELECT file_id, delivered_at,
        regexp_replace(
            unnest(regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\n])+')[2:]), '\r$', ''
        ) AS line
    FROM export_files
), records AS (
    SELECT file_id, delivered_at,
        list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM lines
    WHERE line <> ''
)
SELECT file_id, delivered_at, fields[1] AS row_index, fields[2] AS match_id,
    fields[3] AS message_id, fields[4] AS match_element, len(fields) AS width
FROM records
