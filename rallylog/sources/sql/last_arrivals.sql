SELECT * FROM log_events
WHERE is_arrival
QUALIFY message_id = max(message_id) OVER (PARTITION BY match_id)
