-- The serve rows of the log in console order; copies of a message share their flags.
WITH neighboured AS (
    SELECT match_id, message_id, event_type, server_team,
        count(*) FILTER (event_type = 'PointStarted') OVER console AS serveid,
        lag(event_type) OVER console AS type_before,
        lead(event_type) OVER console AS type_after,
        lead(if(event_type = 'PointScored', scored_by, NULL)) OVER console AS scorer
    FROM log_rows
    WHERE match_id IS NOT NULL
    WINDOW console AS (
        PARTITION BY match_id ORDER BY seq_num NULLS FIRST, message_id NULLS FIRST, row_id
    )
)
SELECT match_id, message_id, server_team, serveid::INT AS serveid,
    max(if(type_before = 'PhysioCalled', 1, 0)) OVER copies AS PhysioCalled,
    max(if(type_after = 'PointFault', 1, 0)) OVER copies AS PointFault,
    max(if(type_after = 'PointLet', 1, 0)) OVER copies AS PointLet,
    max(if(scorer = 'TeamA', 1, 0)) OVER copies AS TeamA_scored,
    max(if(scorer = 'TeamB', 1, 0)) OVER copies AS TeamB_scored
FROM neighboured
WHERE event_type = 'PointStarted' AND message_id IS NOT NULL
WINDOW copies AS (PARTITION BY match_id, message_id)
