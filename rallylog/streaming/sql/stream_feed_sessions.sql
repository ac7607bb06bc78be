WITH marked AS (
    SELECT match_id, message_id, make_timestamp(epoch_us(arrived_at)) AS arrived,
        epoch_us(arrived_at) - lag(epoch_us(arrived_at))
            OVER (PARTITION BY match_id ORDER BY arrived_at) > 300000000 AS after_break
    FROM feed_records
    WHERE match_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (after_break) OVER (PARTITION BY match_id ORDER BY arrived) AS breaks
    FROM marked
)
SELECT match_id, min(arrived) AS first_arrived_at, max(arrived) AS last_arrived_at,
    count(*) AS deliveries, max(message_id) AS last_message_id
FROM numbered
GROUP BY match_id, breaks
