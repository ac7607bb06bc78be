WITH merged AS (
    SELECT match_id, message_id, if(f.record_id IS NULL, l.event_type, f.event_type) AS event_type,
        count(f.record_id) OVER (PARTITION BY match_id) > 0 AS refreshed
    FROM log_events l
    FULL JOIN feed_events f USING (match_id, message_id)
)
SELECT match_id, message_id, event_type, row_number() OVER w AS serve_id,
    if(lag(nullif(event_type, 'PointLet') IGNORE NULLS) OVER w = 'PointFault', 2, 1)
        AS serve_number,
    refreshed
FROM merged
WHERE event_type IN ('PhysioCalled', 'PointLet', 'PointFault', 'PointScored')
WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
