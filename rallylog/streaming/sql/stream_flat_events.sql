SELECT record_id, match_id, message_id, COLUMNS('^match_element_') FROM feed_rows
