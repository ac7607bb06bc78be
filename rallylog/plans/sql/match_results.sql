WITH scored AS (
    SELECT match_id,
        count(*) FILTER (event_type = 'PointScored' AND scored_by = 'TeamA') AS for_a,
        count(*) FILTER (event_type = 'PointScored' AND scored_by = 'TeamB') AS for_b
    FROM log_events
    GROUP BY match_id
)
SELECT match_id,
    if(won = 'TeamA', player_a_id, player_b_id) AS winner_id,
    if(won = 'TeamA', player_b_id, player_a_id) AS loser_id,
    if(won = 'TeamA', for_a, for_b) AS winner_points,
    if(won = 'TeamA', for_b, for_a) AS loser_points,
    f.event_time AS finished_at
FROM last_arrivals
JOIN last_finishes f USING (match_id)
JOIN scored USING (match_id)
WHERE player_a_id <> player_b_id AND won IN ('TeamA', 'TeamB')
