SELECT file_id, row_index, match_id, message_id, match_element,
    CASE
        WHEN width <> 4 THEN 'wrong_width'
        WHEN match_id IS NULL THEN 'bad_match_id'
        WHEN message_id IS NULL THEN 'bad_message_id'
        ELSE 'ok'
    END AS status
FROM typed_export_records
