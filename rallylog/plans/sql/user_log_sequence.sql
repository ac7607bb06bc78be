SELECT user_id, row_number() OVER w AS ordinal, event_id, event_type,
    lag(event_type) OVER w AS previous_type, lead(event_type) OVER w AS next_type,
    if(lag(nullif(coalesce(event_type, ''), 'click') IGNORE NULLS) OVER w = 'error', 2, 1)
        AS attempt,
    count(*) FILTER (event_type = 'purchase') OVER w AS purchases
FROM (SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL)
WINDOW w AS (
    PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST
)
