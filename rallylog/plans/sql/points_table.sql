WITH assigned AS (
    SELECT *, min(message_id) FILTER (event_type = 'PointScored')
        OVER (PARTITION BY match_id ORDER BY message_id DESC) AS closing_id
    FROM log_events
), rallies AS (
    SELECT match_id, closing_id AS message_id,
        count(*) FILTER (event_type = 'PointStarted') AS serves,
        count(*) FILTER (event_type = 'PointFault') AS faults,
        count(*) FILTER (event_type = 'PointLet') AS lets,
        first(event_time ORDER BY assigned.message_id) FILTER (event_type = 'PointStarted')
            AS began
    FROM assigned
    GROUP BY match_id, closing_id
)
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY message_id) AS point_no,
    message_id, server_team, scored_by, point_type, serves, faults, lets,
    epoch_ms(event_time) - epoch_ms(began) AS duration_ms
FROM rallies
JOIN log_events USING (match_id, message_id)
