WITH scores AS (
    SELECT * FROM feed_rows
    WHERE event_type = 'PointScored' AND has_score
        AND match_id IS NOT NULL AND message_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY message_id DESC, arrived_at DESC, record_id DESC
    ) = 1
), players AS (
    SELECT match_id, player_a, player_b FROM event_rows
    WHERE origin <> 'export' AND is_arrival AND message_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id
        ORDER BY origin = 'log', message_id DESC, arrived_at DESC, record_id DESC, row_id DESC
    ) = 1
)
SELECT match_id, message_id, p.player_a, p.player_b, sets_a, sets_b, games_a, games_b,
    points_a, points_b, match_element_nextServer_team AS next_server
FROM scores
LEFT JOIN players p USING (match_id)
