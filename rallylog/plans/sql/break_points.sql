SELECT match_id, server_team AS team, count(*) AS faced, count(*) FILTER (server_won) AS saved,
    saved / faced AS save_rate
FROM service_moves
WHERE receiver_points = 'AD' OR receiver_points = '40' AND server_points IN ('0', '15', '30')
GROUP BY match_id, server_team
