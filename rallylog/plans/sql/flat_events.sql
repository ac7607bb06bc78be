SELECT row_id, match_id, message_id, COLUMNS('^match_element_') FROM log_rows
