SELECT row_id, match_id, message_id, seq_num AS seqNum, event_type AS eventElementType,
    lag(seq_num) OVER console AS LAG_seqNum,
    lag(event_type) OVER console AS LAG_eventElementType,
    lag(scored_by) OVER console AS LAG_scoredBy,
    lead(seq_num) OVER console AS LEAD_seqNum,
    lead(event_type) OVER console AS LEAD_eventElementType,
    lead(scored_by) OVER console AS LEAD_scoredBy
FROM log_rows
WINDOW console AS (
    PARTITION BY match_id ORDER BY seq_num NULLS FIRST, message_id NULLS FIRST, row_id
)
