SELECT row_id, match_id, message_id, point_type AS pointType,
    count(*) FILTER (point_type = 'Ace')
        OVER (PARTITION BY match_id ORDER BY message_id NULLS FIRST, row_id) AS TotalMatchAces
FROM log_rows
