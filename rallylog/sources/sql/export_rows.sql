SELECT * FROM event_rows
WHERE origin = 'export' AND match_id IS NOT NULL AND message_id IS NOT NULL
