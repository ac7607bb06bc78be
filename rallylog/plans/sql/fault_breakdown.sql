WITH play AS (
    SELECT *, lag(event_type, 1, '') OVER (PARTITION BY match_id ORDER BY message_id) AS earlier
    FROM log_events
    WHERE event_type IN ('PointStarted', 'PointFault', 'PointLet', 'PointScored')
)
SELECT player_id, serve_number,
    count(*) FILTER (event_type = 'PointStarted') AS serves,
    count(*) FILTER (event_type <> 'PointStarted') AS faults,
    count(*) FILTER (event_type = 'PointFault' AND match_element_faultType = 'Net') AS in_net,
    count(*) FILTER (event_type = 'PointFault' AND match_element_faultType = 'Out') AS "out",
    count(*) FILTER (event_type = 'PointFault' AND match_element_faultType = 'FootFault')
        AS foot_faults,
    faults - in_net - "out" - foot_faults AS unspecified,
    faults / nullif(serves, 0) AS fault_rate
FROM play
JOIN serving_players USING (match_id, server_team)
WHERE event_type IN ('PointStarted', 'PointFault')
    OR event_type = 'PointScored' AND point_type = 'DoubleFault' AND earlier <> 'PointFault'
GROUP BY player_id, serve_number
