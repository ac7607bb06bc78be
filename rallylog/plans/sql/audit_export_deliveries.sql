WITH usable AS (
    SELECT file_id, match_element, lag(match_element) OVER (
        PARTITION BY match_id, message_id
        ORDER BY delivered_at, file_id, row_index NULLS FIRST, match_element
    ) AS earlier
    FROM export_rows
    WHERE doc IS NOT NULL
), fates AS (
    SELECT file_id, count(match_element) FILTER (earlier IS NULL) AS added,
        count(*) FILTER (earlier = match_element) AS repeated,
        count(*) FILTER (earlier <> match_element) AS changed
    FROM export_files LEFT JOIN usable USING (file_id)
    GROUP BY file_id
)
SELECT file_id,
    'export-' || file_id || '-' || make_timestamp(epoch_us(delivered_at))::DATE || '.csv' AS file_name,
    coalesce(found, 0) AS records,
    records - added - repeated - changed AS rejected, added, repeated, changed,
    nullif(first(file_id) OVER (PARTITION BY csv_text ORDER BY delivered_at, file_id), file_id)
        AS copy_of
FROM export_files JOIN fates USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS found FROM export_records GROUP BY ALL) USING (file_id)
