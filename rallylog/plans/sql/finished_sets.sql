SELECT match_id, set_no::INT AS set_no, s.gamesA AS games_a, s.gamesB AS games_b,
    s.tieBreakScore.pointsA AS tie_break_a, s.tieBreakScore.pointsB AS tie_break_b,
    CASE
        WHEN games_a > games_b OR games_a = games_b AND tie_break_a > tie_break_b THEN 'TeamA'
        WHEN games_a < games_b OR games_a = games_b AND tie_break_a < tie_break_b THEN 'TeamB'
    END AS winner
FROM (
    SELECT match_id, unnest(listed_sets) AS s, generate_subscripts(listed_sets, 1) AS set_no
    FROM last_set_lists
)
