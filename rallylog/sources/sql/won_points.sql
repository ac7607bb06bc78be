-- Scored points whose winner is known, numbered within their match.
SELECT match_id, message_id, scored_by,
    row_number() OVER (PARTITION BY match_id ORDER BY message_id) AS point_no
FROM log_events
WHERE event_type = 'PointScored' AND scored_by IN ('TeamA', 'TeamB')
