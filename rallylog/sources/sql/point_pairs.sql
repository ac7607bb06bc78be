-- Each scored point with the game score that the match's previous one left.
SELECT match_id, message_id, server_team, scored_by, points_a, points_b,
    lag(points_a) OVER w AS before_a, lag(points_b) OVER w AS before_b,
    lag(game_type) OVER w AS before_type
FROM log_events
WHERE event_type = 'PointScored'
WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
