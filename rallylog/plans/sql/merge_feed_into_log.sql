SELECT match_id, message_id, coalesce(f.match_element, l.match_element) AS match_element, CASE
    WHEN f.match_element IS NULL THEN 'kept'
    WHEN l.match_element IS NULL THEN 'inserted'
    WHEN l.match_element = f.match_element THEN 'unchanged'
    ELSE 'updated'
END AS outcome
FROM log_events l
FULL JOIN feed_events f USING (match_id, message_id)
