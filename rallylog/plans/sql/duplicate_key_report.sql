SELECT match_id, message_id, count(*) AS copies, count(DISTINCT [match_element]) AS versions,
    versions > 1 AS conflicting, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM keystrokes
WHERE match_id IS NOT NULL AND message_id IS NOT NULL
GROUP BY match_id, message_id
HAVING copies > 1
