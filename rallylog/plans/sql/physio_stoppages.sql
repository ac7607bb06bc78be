WITH attributed AS (
    SELECT *,
        max(message_id) FILTER (event_type IN ('PhysioCalled', 'PointStarted'))
            OVER (PARTITION BY match_id ORDER BY message_id) AS cause,
        min(message_id) FILTER (event_type = 'PointStarted')
            OVER (PARTITION BY match_id ORDER BY message_id DESC) AS next_serve
    FROM log_events
), treatments AS (
    SELECT match_id, cause, match_element_matchStatus_matchState_treatmentLocation AS location
    FROM attributed
    WHERE event_type = 'MatchStatusUpdate' AND state = 'MedicalTreatment'
    QUALIFY message_id = min(message_id) OVER (PARTITION BY match_id, cause)
)
SELECT c.match_id, c.message_id, c.match_element_team AS team, t.cause IS NOT NULL AS treated,
    t.location AS treatment_location, c.next_serve AS resumed_message_id,
    epoch_ms(s.event_time) - epoch_ms(c.event_time) AS stoppage_ms
FROM attributed c
LEFT JOIN treatments t ON t.match_id = c.match_id AND t.cause = c.message_id
LEFT JOIN log_events s ON s.match_id = c.match_id AND s.message_id = c.next_serve
WHERE c.event_type = 'PhysioCalled'
