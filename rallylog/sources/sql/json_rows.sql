-- The rows of all three inputs, with each readable document as standard JSON in `doc`.
WITH received AS (
    SELECT 'log' AS origin, * FROM keystrokes
    UNION ALL BY NAME SELECT 'feed' AS origin, * FROM feed_records
    UNION ALL BY NAME SELECT 'export' AS origin, * FROM typed_export_records
), requoted AS (
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(match_element, $$"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|["']$$),
        lambda token: CASE
            WHEN NOT starts_with(token, $$'$$) THEN token
            WHEN NOT regexp_matches(token, '["\\]') THEN replace(token, $$'$$, '"')
            ELSE '"' || array_to_string(list_transform(
                regexp_extract_all(token[2:-2], '\\.|"|[^"\\]+'),
                lambda part: CASE part WHEN $$\'$$ THEN $$'$$ WHEN '"' THEN '\"' ELSE part END
            ), '') || '"'
        END
    ), '') AS standard
    FROM received
)
-- DuckDB's parser lets NaN, Infinity and trailing commas pass; JSON does not.
SELECT * EXCLUDE (standard), CASE
    WHEN regexp_matches(standard, '^\s*\{') AND json_valid(standard) AND NOT regexp_matches(
        regexp_replace(standard, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]'
    ) THEN standard
END::JSON AS doc
FROM requoted
