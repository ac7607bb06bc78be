-- Every value at any depth of the log's readable documents.
WITH RECURSIVE nodes AS (
    SELECT row_id, match_id, message_id, '' AS path, false AS in_array, doc AS value
    FROM json_rows
    WHERE origin = 'log' AND doc IS NOT NULL
    UNION ALL
    SELECT row_id, match_id, message_id, path || member.key, in_array OR member.key = '[]',
        member.value
    FROM (
        SELECT * EXCLUDE (value), unnest(CASE json_type(value)
            WHEN 'OBJECT' THEN list_transform(
                map_entries(try_cast(value AS MAP(VARCHAR, JSON))),
                lambda entry: {'key': '.' || entry.key, 'value': entry.value}
            )
            WHEN 'ARRAY' THEN list_transform(
                json_extract(value, '$[*]'), lambda element: {'key': '[]', 'value': element}
            )
        END) AS member
        FROM nodes
    )
)
SELECT * REPLACE (path[2:] AS path), CASE coalesce(json_type(value), 'NULL')
    WHEN 'OBJECT' THEN 'struct'
    WHEN 'VARCHAR' THEN 'string'
    WHEN 'UBIGINT' THEN 'bigint'
    ELSE lower(coalesce(json_type(value), 'NULL'))
END AS kind
FROM nodes
WHERE path <> ''
