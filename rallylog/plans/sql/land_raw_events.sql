SELECT row_id, match_id, message_id, match_element, event_time::DATE AS event_date FROM log_rows
