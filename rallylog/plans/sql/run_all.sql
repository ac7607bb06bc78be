SELECT match_id, message_id, row_number() OVER w AS serve_id, event_type,
    if(lag(decider IGNORE NULLS) OVER w = 'PointFault', 2, 1) AS serve_number,
    CASE WHEN event_type = 'PointScored'
        THEN if(len(listed_sets) > 0, sets_a, reported_setsA) END AS setsA,
    CASE WHEN event_type = 'PointScored'
        THEN if(len(listed_sets) > 0, sets_b + level_sets, reported_setsB) END AS setsB
FROM export_rows
WHERE event_type IN ('PhysioCalled', 'PointLet', 'PointFault', 'PointScored')
WINDOW w AS (PARTITION BY match_id ORDER BY message_id, file_id, row_index NULLS FIRST)
