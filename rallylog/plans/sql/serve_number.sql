SELECT match_id, message_id, server_team,
    if(event_type = 'PhysioCalled', 1, 0) AS eventElementType_PhysioCalled,
    row_number() OVER w AS serve_id,
    if(lag(decider IGNORE NULLS) OVER w = 'PointFault', 2, 1) AS serve_number,
    if(event_type = 'PointFault', 1, 0) AS eventElementType_PointFault,
    if(event_type = 'PointLet', 1, 0) AS eventElementType_PointLet,
    if(scored_by = 'TeamA', 1, 0) AS details_scoredBy_TeamA,
    if(scored_by = 'TeamB', 1, 0) AS details_scoredBy_TeamB
FROM log_rows
WHERE match_id IS NOT NULL AND message_id IS NOT NULL
    AND event_type IN ('PhysioCalled', 'PointLet', 'PointFault', 'PointScored')
WINDOW w AS (PARTITION BY match_id ORDER BY message_id, row_id)
