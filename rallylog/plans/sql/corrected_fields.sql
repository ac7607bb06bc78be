WITH versions AS (
    SELECT *, lag(row_id) OVER (PARTITION BY match_id, message_id ORDER BY row_id) AS previous_row_id
    FROM log_rows
    WHERE match_id IS NOT NULL AND message_id IS NOT NULL AND doc IS NOT NULL
), plain AS (
    SELECT row_id, COLUMNS(lambda c: c LIKE 'match_element_%' AND c NOT LIKE '%SetsScore')::VARCHAR
    FROM versions
), sets AS (
    SELECT row_id, place, s.gamesA, s.gamesB, s.tieBreakScore.pointsA AS "tieBreakScore.pointsA",
        s.tieBreakScore.pointsB AS "tieBreakScore.pointsB"
    FROM (SELECT row_id, unnest(listed_sets) s, generate_subscripts(listed_sets, 1) place FROM versions)
), leaves AS (
    SELECT row_id, replace(name[15:], '_', '.') AS path, value
    FROM (UNPIVOT plain ON COLUMNS(* EXCLUDE row_id))
    UNION ALL SELECT row_id, 'score.previousSetsScore[' || place || '].' || name, value::VARCHAR
    FROM (UNPIVOT sets ON COLUMNS(* EXCLUDE (row_id, place)))
), earlier AS (
    SELECT v.row_id, path, value FROM versions v JOIN leaves l ON l.row_id = v.previous_row_id
)
SELECT match_id, message_id, row_id, previous_row_id, path,
    earlier.value AS old_value, leaves.value AS new_value
FROM earlier FULL JOIN leaves USING (row_id, path) JOIN versions USING (row_id)
WHERE previous_row_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
