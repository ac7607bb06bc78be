WITH flagged AS (
    SELECT match_id, message_id, event_type, server_team, serve_number,
        count(*) FILTER (event_type = 'PointStarted') OVER w AS serveid,
        if(lag(event_type) OVER w = 'PhysioCalled', 1, 0) AS PhysioCalled,
        if(lead(event_type) OVER w = 'PointFault', 1, 0) AS PointFault,
        if(lead(event_type) OVER w = 'PointLet', 1, 0) AS PointLet,
        lead(if(event_type = 'PointScored', scored_by, NULL)) OVER w AS scorer,
        count(*) FILTER (point_type = 'Ace')
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS aces_before
    FROM log_events
    WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
)
SELECT match_id, s.message_id, serveid,
    if(s.server_team = 'TeamB', a.player_b, a.player_a) AS server,
    PhysioCalled, PointFault, PointLet, if(scorer = 'TeamA', 1, 0) AS TeamA_scored,
    if(scorer = 'TeamB', 1, 0) AS TeamB_scored, s.serve_number, aces_before
FROM flagged s
LEFT JOIN last_arrivals a USING (match_id)
WHERE s.event_type = 'PointStarted'
