-- The player who serves for each team of a match.
SELECT * FROM (
    SELECT match_id, unnest(['TeamA', 'TeamB']) AS server_team,
        unnest([player_a_id, player_b_id]) AS player_id
    FROM last_arrivals
)
WHERE player_id IS NOT NULL
