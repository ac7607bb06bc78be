-- The latest readable version of each message in the log, and the serve that is due at it.
WITH latest AS (
    SELECT * FROM log_rows
    WHERE match_id IS NOT NULL AND message_id IS NOT NULL AND doc IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY match_id, message_id)
)
SELECT *, if(last_value(decider IGNORE NULLS) OVER earlier = 'PointFault', 2, 1) AS serve_number
FROM latest
WINDOW earlier AS (
    PARTITION BY match_id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
