WITH steps AS (
    SELECT match_id, event_type AS from_type,
        lead(event_type) OVER (PARTITION BY match_id ORDER BY message_id) AS to_type
    FROM log_events
    WHERE event_type IS NOT NULL
)
SELECT from_type, to_type, count(*) AS pairs, count(DISTINCT match_id) AS matches,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM steps
WHERE to_type IS NOT NULL
GROUP BY from_type, to_type
