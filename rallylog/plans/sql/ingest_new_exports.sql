SELECT match_id, message_id, match_element, file_id, count(*) OVER message AS copies
FROM export_rows
WHERE doc IS NOT NULL
WINDOW message AS (PARTITION BY match_id, message_id)
QUALIFY row_number() OVER (
    message ORDER BY delivered_at DESC, file_id DESC, row_index DESC NULLS LAST, match_element DESC
) = 1
