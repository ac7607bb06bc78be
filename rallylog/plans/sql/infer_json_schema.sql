WITH seen AS (
    SELECT path,
        list_sort(list(DISTINCT kind) FILTER (kind <> 'null' AND value::VARCHAR <> '""')) AS kinds
    FROM log_nodes
    GROUP BY path
), typed AS (
    SELECT path, CASE
        WHEN len(kinds) = 1 THEN kinds[1]
        WHEN kinds = ['bigint', 'double'] THEN 'double'
        ELSE 'string'
    END AS data_type
    FROM seen
)
SELECT * FROM typed t
WHERE NOT EXISTS (
    SELECT 1 FROM typed above
    WHERE above.data_type = 'string'
        AND (starts_with(t.path, above.path || '.') OR starts_with(t.path, above.path || '[]'))
)
