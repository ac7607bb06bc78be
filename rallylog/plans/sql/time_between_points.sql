WITH gaps AS (
    SELECT match_id, lead(server_team) OVER w AS server_team,
        lead(epoch_ms(event_time)) OVER w - epoch_ms(event_time) AS ms
    FROM log_events
    WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
    QUALIFY event_type = 'PointScored' AND lead(event_type) OVER w = 'PointStarted'
        AND (points_a = '0' AND points_b = '0') IS NOT TRUE
), ranked AS (
    SELECT player_id, ms, count(*) OVER (PARTITION BY player_id ORDER BY ms) AS at_or_below,
        count(*) OVER (PARTITION BY player_id) AS total
    FROM gaps
    JOIN serving_players USING (match_id, server_team)
    WHERE ms >= 0
)
SELECT player_id, count(*) AS pauses, count(*) FILTER (ms > 25000) AS over_limit,
    avg(ms) AS mean_ms, min(ms) FILTER (2 * at_or_below >= total) AS median_ms,
    min(ms) FILTER (10 * at_or_below >= 9 * total) AS p90_ms
FROM ranked
GROUP BY player_id
