SELECT file_id, row_index, match_id, message_id, match_element FROM export_records
