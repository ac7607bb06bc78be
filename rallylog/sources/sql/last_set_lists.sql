SELECT match_id, listed_sets, sets_a, sets_b FROM log_events
WHERE event_type = 'PointScored' AND len(listed_sets) > 0
QUALIFY message_id = max(message_id) OVER (PARTITION BY match_id)
