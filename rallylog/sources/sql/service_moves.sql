-- Points of standard games, with both scores written from the server's side.
SELECT match_id, server_team, scored_by = server_team AS server_won,
    if(server_team = 'TeamA', before_a, before_b) AS server_points,
    if(server_team = 'TeamA', before_b, before_a) AS receiver_points,
    if(server_team = 'TeamA', points_a, points_b) AS server_after,
    if(server_team = 'TeamA', points_b, points_a) AS receiver_after
FROM point_pairs
WHERE before_type = 'StandardGame' AND server_team IN ('TeamA', 'TeamB')
    AND scored_by IN ('TeamA', 'TeamB')
