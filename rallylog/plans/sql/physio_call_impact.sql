WITH nearby AS (
    SELECT c.match_id, c.message_id, c.match_element_team AS team, p.scored_by,
        p.message_id < c.message_id AS is_before
    FROM log_events c
    LEFT JOIN won_points p USING (match_id)
    WHERE c.event_type = 'PhysioCalled' AND team IN ('TeamA', 'TeamB')
    QUALIFY row_number() OVER (
        PARTITION BY c.match_id, c.message_id, is_before
        ORDER BY if(is_before, -point_no, point_no)
    ) <= 10
)
SELECT match_id, message_id, team,
    count(*) FILTER (is_before) AS points_before,
    count(*) FILTER (is_before AND scored_by = team) AS won_before,
    count(*) FILTER (NOT is_before) AS points_after,
    count(*) FILTER (NOT is_before AND scored_by = team) AS won_after
FROM nearby
GROUP BY match_id, message_id, team
