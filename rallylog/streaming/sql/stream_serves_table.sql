WITH flagged AS (
    SELECT match_id, message_id, event_type, server_team,
        count(*) FILTER (event_type = 'PointStarted') OVER w AS serveid,
        if(lag(event_type) OVER w = 'PhysioCalled', 1, 0) AS PhysioCalled,
        if(lead(event_type) OVER w = 'PointFault', 1, 0) AS PointFault,
        if(lead(event_type) OVER w = 'PointLet', 1, 0) AS PointLet,
        lead(if(event_type = 'PointScored', scored_by, NULL)) OVER w AS scorer
    FROM feed_events
    WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
), players AS (
    SELECT match_id, player_a, player_b FROM feed_events
    WHERE is_arrival
    QUALIFY message_id = max(message_id) OVER (PARTITION BY match_id)
)
SELECT match_id, message_id, serveid, if(server_team = 'TeamB', player_b, player_a) AS server,
    PhysioCalled, PointFault, PointLet, if(scorer = 'TeamA', 1, 0) AS TeamA_scored,
    if(scorer = 'TeamB', 1, 0) AS TeamB_scored
FROM flagged
LEFT JOIN players USING (match_id)
WHERE event_type = 'PointStarted'
