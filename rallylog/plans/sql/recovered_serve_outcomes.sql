WITH attributed AS (
    SELECT *, max(message_id) FILTER (event_type = 'PointStarted')
        OVER (PARTITION BY match_id ORDER BY message_id) AS serve
    FROM log_events
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, serve ORDER BY message_id) - 2 AS skipped
    FROM attributed
), results AS (
    SELECT * FROM placed
    WHERE event_type IN ('PointFault', 'PointLet', 'PointScored')
    QUALIFY message_id = min(message_id) OVER (PARTITION BY match_id, serve)
)
SELECT s.match_id, s.message_id,
    CASE sign(skipped) WHEN 0 THEN 'direct' WHEN 1 THEN 'recovered' ELSE 'lost' END AS status,
    r.message_id AS outcome_message_id, r.event_type AS outcome,
    if(r.event_type = 'PointScored', r.scored_by, NULL) AS scored_by,
    skipped AS events_between
FROM log_events s
LEFT JOIN results r ON r.match_id = s.match_id AND r.serve = s.message_id
WHERE s.event_type = 'PointStarted'
