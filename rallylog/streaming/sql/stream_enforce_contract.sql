SELECT DISTINCT record_id, match_id, message_id, CASE
    WHEN doc IS NULL THEN 'unreadable'
    WHEN match_id IS NULL OR message_id IS NULL THEN 'null_key'
    WHEN record_id IN (SELECT record_id FROM document_issues WHERE issue = 'mistyped')
        THEN 'mistyped'
    WHEN record_id <> first(record_id) OVER same_text THEN 'resent'
    ELSE 'accepted'
END AS verdict
FROM json_rows
WHERE origin = 'feed'
WINDOW same_text AS (
    PARTITION BY match_id, message_id, match_element ORDER BY arrived_at, record_id
)
