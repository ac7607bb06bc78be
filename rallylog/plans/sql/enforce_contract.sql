WITH checked AS (
    SELECT row_id, match_id, message_id, CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN match_id IS NULL OR message_id IS NULL THEN 'null_key'
        WHEN row_id IN (SELECT row_id FROM document_issues WHERE issue = 'mistyped')
            THEN 'mistyped'
    END AS fault
    FROM json_rows
    WHERE origin = 'log'
)
SELECT row_id, match_id, message_id, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN row_id < max(row_id) OVER (PARTITION BY match_id, message_id, fault) THEN 'duplicate_key'
    ELSE 'accepted'
END AS verdict
FROM checked
