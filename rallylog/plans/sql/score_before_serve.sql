SELECT s.match_id, s.message_id, p.message_id AS source_message_id,
    if(p.message_id IS NULL, '0', p.points_a) AS points_a,
    if(p.message_id IS NULL, '0', p.points_b) AS points_b,
    if(p.message_id IS NULL, 0, p.games_a) AS games_a,
    if(p.message_id IS NULL, 0, p.games_b) AS games_b,
    coalesce(p.sets_a, 0) AS sets_a, coalesce(p.sets_b, 0) AS sets_b
FROM (SELECT * FROM log_events WHERE event_type = 'PointStarted') s
ASOF LEFT JOIN (SELECT * FROM log_events WHERE event_type = 'PointScored' AND has_score) p
    ON s.match_id = p.match_id AND s.message_id > p.message_id
