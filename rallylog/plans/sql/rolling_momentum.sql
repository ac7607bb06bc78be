SELECT match_id, point_no, message_id,
    (sum(if(scored_by = 'TeamA', 1, -1)) OVER w)::BIGINT AS lead_a,
    avg(if(scored_by = 'TeamA', 1, 0)) OVER (w ROWS 9 PRECEDING) AS recent_share_a
FROM won_points
WINDOW w AS (PARTITION BY match_id ORDER BY point_no)
