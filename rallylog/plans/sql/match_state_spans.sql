WITH openings AS (
    SELECT match_id, message_id, state, event_time FROM log_events
    WHERE event_type = 'MatchStatusUpdate' AND state IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY match_id ORDER BY message_id)
), spans AS (
    SELECT match_id, message_id AS start_message_id, state,
        lead(message_id) OVER w AS end_message_id,
        event_time AS started_at, lead(event_time) OVER w AS ended_at
    FROM openings
    WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
)
SELECT *, epoch_ms(ended_at) - epoch_ms(started_at) AS duration_ms, (
    SELECT count(*) FROM log_events e
    WHERE e.match_id = s.match_id AND e.event_type = 'PointScored'
        AND e.message_id > start_message_id AND coalesce(e.message_id < end_message_id, true)
) AS points
FROM spans s
