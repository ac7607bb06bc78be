-- The records of the CSV exports with numeric ids; invalid ones are null.
SELECT * REPLACE (
    try_cast(regexp_extract(row_index, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS row_index,
    try_cast(regexp_extract(match_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS match_id,
    try_cast(regexp_extract(message_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS message_id
)
FROM export_records
