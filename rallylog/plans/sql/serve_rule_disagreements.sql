WITH judged AS (
    SELECT match_id, message_id, serve_number = 2 AS numbered,
        lag(PointFault, 1, 0) OVER (PARTITION BY match_id ORDER BY serveid) = 1 AS after_fault
    FROM enriched_serves
)
SELECT match_id, count(*) AS serves, count(*) FILTER (after_fault) AS by_flag,
    count(*) FILTER (numbered) AS by_number,
    count(*) FILTER (after_fault <> numbered) AS disagreements,
    min(message_id) FILTER (after_fault <> numbered) AS first_message_id
FROM judged
GROUP BY match_id
