WITH records AS (
    SELECT DISTINCT record_id, arrived_at, match_id, message_id, event_type, point_type, decider
    FROM feed_rows
    WHERE match_id IS NOT NULL AND message_id IS NOT NULL AND doc IS NOT NULL
), taken AS (
    SELECT *, row_number() OVER arrival AS seen FROM records
    WINDOW arrival AS (PARTITION BY match_id ORDER BY arrived_at, record_id)
    QUALIFY (message_id <= max(message_id)
        OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
)
SELECT match_id, message_id, row_number() OVER w AS ordinal, event_type,
    lag(event_type) OVER w AS previous_type,
    CASE WHEN decider IS NOT NULL OR event_type = 'PointLet'
        THEN if(lag(decider IGNORE NULLS) OVER w = 'PointFault', 2, 1)
    END AS serve_number,
    count(*) FILTER (point_type = 'Ace') OVER w AS TotalMatchAces,
    seen - ordinal AS dropped_before
FROM taken
WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
