WITH speeds AS (
    SELECT player_id, serve_number, try_cast((doc -> '$.serveSpeedKph')::VARCHAR AS DOUBLE) AS kph
    FROM log_events
    JOIN serving_players USING (match_id, server_team)
    WHERE event_type = 'PointStarted'
)
SELECT player_id, serve_number, count(*) AS serves, count(*) FILTER (kph > 0) AS measured,
    avg(kph) FILTER (kph > 0) AS mean_kph, max(kph) FILTER (kph > 0) AS max_kph
FROM speeds
GROUP BY player_id, serve_number
