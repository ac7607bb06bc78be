SELECT row_id, match_id, message_id, path,
    CASE WHEN kind = 'string' THEN value ->> '$' END AS text_value,
    CASE WHEN kind IN ('bigint', 'double') THEN value::DOUBLE END AS number_value,
    CASE WHEN kind = 'boolean' THEN value::BOOLEAN END AS bool_value,
    CASE WHEN kind = 'array' THEN json_array_length(value)::INT END AS array_length
FROM log_nodes
WHERE NOT in_array AND kind NOT IN ('struct', 'null')
