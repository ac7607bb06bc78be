SELECT match_id, count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (event_type = 'PointStarted') AS PointStarted,
    count(DISTINCT message_id) FILTER (event_type = 'PointFault') AS PointFault,
    count(DISTINCT message_id) FILTER (event_type = 'PointLet') AS PointLet,
    count(DISTINCT message_id) FILTER (event_type = 'PointScored') AS PointScored,
    count(DISTINCT message_id) FILTER (event_type = 'PhysioCalled') AS PhysioCalled,
    count(DISTINCT message_id) FILTER (event_type = 'MatchStatusUpdate') AS MatchStatusUpdate
FROM log_rows
WHERE match_id IS NOT NULL AND message_id IS NOT NULL
GROUP BY match_id
