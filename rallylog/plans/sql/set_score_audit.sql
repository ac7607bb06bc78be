WITH judged AS (
    SELECT *, reported_setsA IS NULL OR reported_setsB IS NULL AS is_unreported,
        NOT is_unreported AND (reported_setsA <> sets_a OR reported_setsB <> sets_b) AS is_wrong
    FROM log_events
    WHERE event_type = 'PointScored'
)
SELECT match_id, count(*) AS points, count(*) FILTER (is_unreported) AS unreported,
    count(*) FILTER (is_wrong) AS wrong,
    min(message_id) FILTER (is_wrong) AS first_wrong_message_id,
    count(*) FILTER (level_sets > 0) AS with_level_set
FROM judged
GROUP BY match_id
