SELECT row_id, match_id, message_id, listed_sets AS score_previousSetsScore,
    if(len(listed_sets) > 0, sets_a, reported_setsA) AS score_overallSetScore_setsA,
    if(len(listed_sets) > 0, sets_b + level_sets, reported_setsB) AS score_overallSetScore_setsB
FROM log_rows
WHERE event_type = 'PointScored'
