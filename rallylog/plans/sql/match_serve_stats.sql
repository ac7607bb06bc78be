SELECT match_id, server_team AS team,
    count(*) FILTER (serve_number = 1) AS first_points,
    count(*) FILTER (serve_number = 1 AND scored_by = server_team) AS first_won,
    count(*) FILTER (serve_number = 2) AS second_points,
    count(*) FILTER (serve_number = 2 AND scored_by = server_team) AS second_won,
    count(*) FILTER (point_type = 'Ace') AS aces,
    count(*) FILTER (point_type = 'DoubleFault') AS double_faults,
    first_points / count(*) AS first_serve_rate
FROM log_events
WHERE event_type = 'PointScored' AND server_team IN ('TeamA', 'TeamB')
    AND scored_by IN ('TeamA', 'TeamB')
GROUP BY match_id, server_team
