WITH totals AS (
    SELECT match_id, count(*) FILTER (event_type = 'PointScored') AS points,
        min(event_time) AS started_at, max(event_time) AS ended_at
    FROM log_events
    GROUP BY match_id
)
SELECT match_id, player_a, player_b, won AS winner, reason AS finish_reason,
    coalesce(s.sets_a, 0) AS sets_a, coalesce(s.sets_b, 0) AS sets_b,
    array_to_string(
        list_transform(s.listed_sets, lambda x: coalesce(x.gamesA || '-' || x.gamesB, '?')), ' '
    ) AS scoreline,
    points, started_at, ended_at
FROM totals
LEFT JOIN last_arrivals USING (match_id)
LEFT JOIN last_finishes USING (match_id)
LEFT JOIN last_set_lists s USING (match_id)
