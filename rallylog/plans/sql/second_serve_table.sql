WITH flagged AS (
    SELECT *, lag(PointFault, 1, 0) OVER (PARTITION BY match_id ORDER BY serveid) AS SecondServe
    FROM logged_serves
)
SELECT if(s.server_team = 'TeamB', a.player_b, a.player_a) AS server, PhysioCalled, SecondServe,
    serveid, PointFault, PointLet, TeamA_scored, TeamB_scored, s.match_id
FROM flagged s
JOIN log_rows a ON a.match_id = s.match_id AND a.is_arrival
