WITH serves AS (
    SELECT match_id, message_id, row_number() OVER console AS place,
        lead(event_type) OVER console AS outcome
    FROM export_rows
    WINDOW console AS (
        PARTITION BY match_id
        ORDER BY seq_num NULLS FIRST, message_id, file_id, row_index NULLS FIRST
    )
    QUALIFY event_type = 'PointStarted'
), shared AS (
    SELECT *, bool_or(outcome = 'PointFault') OVER (PARTITION BY match_id, message_id) AS faulted
    FROM serves
), after_faults AS (
    SELECT match_id FROM shared
    QUALIFY lag(faulted) OVER (PARTITION BY match_id ORDER BY place)
)
SELECT match_id, count(*) AS events, max(sets_a) AS sets_a, max(sets_b) AS sets_b,
    count(*) FILTER (point_type = 'Ace') AS aces,
    count(*) FILTER (is_arrival) * count(*) FILTER (event_type = 'PointStarted') AS serves,
    count(*) FILTER (is_arrival)
        * (SELECT count(*) FROM after_faults f WHERE f.match_id = r.match_id) AS second_serves
FROM export_rows r
GROUP BY match_id
