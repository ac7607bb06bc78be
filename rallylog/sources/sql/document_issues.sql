-- The undeclared and mistyped fields of each document, looking into declared fields only.
WITH RECURSIVE members AS (
    SELECT origin, row_id, record_id, '' AS path, doc AS value
    FROM json_rows
    WHERE origin <> 'export' AND doc IS NOT NULL
    UNION ALL
    SELECT origin, row_id, record_id, path || member.key, member.value
    FROM (
        SELECT origin, row_id, record_id, m.path, unnest(CASE d.kind
            WHEN 'OBJECT' THEN list_transform(
                map_entries(try_cast(value AS MAP(VARCHAR, JSON))),
                lambda entry: {'key': '.' || entry.key, 'value': entry.value}
            )
            WHEN 'ARRAY' THEN list_transform(
                json_extract(value, '$[*]'), lambda element: {'key': '[]', 'value': element}
            )
        END) AS member
        FROM members m
        JOIN declared_paths d ON d.path = m.path[2:] AND d.kind = json_type(value)
    )
)
SELECT DISTINCT origin, row_id, record_id, m.path[2:] AS path, CASE
    WHEN d.kind IS NULL THEN 'undeclared'
    WHEN d.kind IN ('OBJECT', 'ARRAY') AND d.kind <> json_type(value) THEN 'mistyped'
    WHEN d.kind = 'BIGINT' AND try_cast(regexp_extract(value, '^-?\d+$') AS BIGINT) IS NULL
        THEN 'mistyped'
END AS issue
FROM members m
LEFT JOIN declared_paths d ON d.path = m.path[2:]
WHERE json_type(value) <> 'NULL' AND issue IS NOT NULL
