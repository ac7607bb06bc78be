WITH letters AS (
    SELECT match_id, message_id, CASE
        WHEN event_type IN ('PointFault', 'PointLet') THEN event_type[6]
        WHEN event_type = 'PointScored' AND scored_by IN ('TeamA', 'TeamB') THEN scored_by[5]
    END AS letter
    FROM log_events
), runs AS (
    SELECT string_agg(letter, '')
        OVER (PARTITION BY match_id ORDER BY message_id ROWS 4 PRECEDING) AS pattern
    FROM letters
    WHERE letter IS NOT NULL
)
SELECT pattern, count(*) AS occurrences FROM runs
WHERE len(pattern) = 5
GROUP BY pattern
QUALIFY 200 * occurrences >= sum(occurrences) OVER ()
