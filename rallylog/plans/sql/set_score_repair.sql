SELECT row_id, match_id, message_id, reported_setsA, reported_setsB,
    {'setsA': sets_a, 'setsB': sets_b} AS fixedOverallScore
FROM log_rows
