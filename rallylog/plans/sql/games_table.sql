WITH assigned AS (
    SELECT *, min(message_id) FILTER (points_a = '0' AND points_b = '0')
        OVER (PARTITION BY match_id ORDER BY message_id DESC) AS last_message_id
    FROM log_events
    WHERE event_type = 'PointScored'
)
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY last_message_id) AS game_no,
    last_message_id, points, server_team, winner, tie_break,
    CASE WHEN NOT tie_break AND server_team IN ('TeamA', 'TeamB') AND winner IN ('TeamA', 'TeamB')
        THEN winner = server_team
    END AS held
FROM (
    SELECT match_id, last_message_id, count(*) AS points,
        first(server_team ORDER BY message_id) AS server_team,
        last(scored_by ORDER BY message_id) AS winner,
        count(*) FILTER (game_type = 'TieBreak' AND message_id < last_message_id) > 0 AS tie_break
    FROM assigned
    WHERE last_message_id IS NOT NULL
    GROUP BY match_id, last_message_id
)
