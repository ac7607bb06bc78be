WITH samples AS (
    SELECT event_type, min(row_id) AS sample_row_id
    FROM json_rows, unnest([
        'PointStarted', 'PointFault', 'PointLet', 'PointScored', 'PhysioCalled', 'MatchStatusUpdate'
    ]) AS names (event_type)
    WHERE origin = 'log' AND doc IS NOT NULL AND contains(match_element, event_type)
    GROUP BY event_type
)
SELECT event_type, path, if(kind = 'null', 'string', kind) AS data_type, sample_row_id
FROM samples
JOIN log_nodes ON row_id = sample_row_id
WHERE NOT in_array AND kind <> 'struct'
