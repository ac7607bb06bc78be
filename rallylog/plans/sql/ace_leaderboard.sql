SELECT date_trunc('week', event_time)::DATE AS week_start, player_id, count(*) AS aces,
    count(DISTINCT match_id) AS matches,
    (rank() OVER (PARTITION BY week_start ORDER BY aces DESC))::INT AS place
FROM log_events
JOIN serving_players USING (match_id, server_team)
WHERE event_type = 'PointScored' AND point_type = 'Ace' AND event_time IS NOT NULL
GROUP BY week_start, player_id
QUALIFY place <= 10
