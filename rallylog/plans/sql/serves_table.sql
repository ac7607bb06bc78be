SELECT if(s.server_team = 'TeamB', a.player_b, a.player_a) AS server, PhysioCalled, serveid,
    PointFault, PointLet, TeamA_scored, TeamB_scored, s.match_id, s.message_id
FROM logged_serves s
JOIN log_rows a ON a.match_id = s.match_id AND a.is_arrival
