WITH checked AS (
    SELECT *, if(scored_by = 'TeamA', before_a, before_b) AS own,
        if(scored_by = 'TeamA', before_b, before_a) AS other,
        if(scored_by = 'TeamA', [points_a, points_b], [points_b, points_a]) AS found
    FROM point_pairs
    WHERE before_type = 'StandardGame' AND scored_by IN ('TeamA', 'TeamB')
        AND before_a IN ('0', '15', '30', '40', 'AD') AND before_b IN ('0', '15', '30', '40', 'AD')
        AND points_a IS NOT NULL AND points_b IS NOT NULL
)
SELECT match_id, message_id, before_a || '-' || before_b AS score_before, scored_by,
    points_a || '-' || points_b AS score_after
FROM checked
WHERE NOT CASE
    WHEN own = '0' THEN found = ['15', other]
    WHEN own = '15' THEN found = ['30', other]
    WHEN own = '30' THEN found = ['40', other]
    WHEN own = '40' AND other = 'AD' THEN found = ['40', '40']
    WHEN own = '40' AND other = '40' THEN found IN (['AD', '40'], ['0', '0'])
    ELSE found = ['0', '0']
END
