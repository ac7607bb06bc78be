SELECT row_id,
    CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN doc::VARCHAR = match_element THEN 'strict'
        ELSE 'single_quoted'
    END AS dialect,
    doc::VARCHAR AS strict_json, player_a AS team_a_player, player_b AS team_b_player,
    match_element_reason AS reason
FROM log_rows
