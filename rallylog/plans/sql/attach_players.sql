WITH players AS (
    SELECT match_id, player_a, player_b FROM log_rows
    WHERE is_arrival
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY message_id DESC NULLS LAST, row_id DESC
    ) = 1
)
SELECT row_id, r.match_id, message_id,
    if(server_team = 'TeamB', p.player_b, p.player_a) AS server,
    if(server_team = 'TeamB', p.player_a, p.player_b) AS receiver,
    p.match_id IS NOT NULL AS has_arrival
FROM log_rows r
LEFT JOIN players p ON p.match_id = r.match_id
