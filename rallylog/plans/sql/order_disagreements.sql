SELECT match_id, message_id, seq_num,
    row_number() OVER (PARTITION BY match_id ORDER BY message_id) AS message_position,
    row_number() OVER (PARTITION BY match_id ORDER BY seq_num, message_id) AS seq_position
FROM log_events
WHERE seq_num IS NOT NULL
QUALIFY message_position <> seq_position
