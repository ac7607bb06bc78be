SELECT match_id, match_element_won AS won, match_element_reason AS reason, event_time
FROM log_events
WHERE event_type = 'MatchFinished'
QUALIFY message_id = max(message_id) OVER (PARTITION BY match_id)
