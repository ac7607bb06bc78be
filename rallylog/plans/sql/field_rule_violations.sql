WITH checks AS (
    SELECT row_id, r.*,
        CASE WHEN kind = 'BIGINT'
            THEN try_cast(regexp_extract(doc -> ('$.' || field_path), '^-?\d+$') AS BIGINT)
        END AS number,
        if(kind = 'BIGINT', number::VARCHAR, doc ->> ('$.' || field_path)) AS found_value
    FROM log_rows l
    JOIN field_rules r ON r.event_type IS NULL OR r.event_type = l.event_type
    JOIN declared_paths d ON d.path = r.field_path
    WHERE doc IS NOT NULL AND kind IN ('VARCHAR', 'BIGINT') AND NOT contains(path, '[]')
)
SELECT row_id, rule_id, field_path, CASE
    WHEN found_value IS NULL THEN if(is_required, 'missing', NULL)
    WHEN NOT list_contains(allowed_values, found_value) THEN 'not_allowed'
    WHEN number < min_value OR number > max_value THEN 'out_of_range'
END AS violation, found_value
FROM checks
WHERE violation IS NOT NULL
