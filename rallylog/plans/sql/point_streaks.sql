WITH islands AS (
    SELECT *,
        point_no - row_number() OVER (PARTITION BY match_id, scored_by ORDER BY point_no) AS run
    FROM won_points
), streaks AS (
    SELECT match_id, scored_by AS team, count(*) AS longest,
        min(message_id) AS first_message_id, max(message_id) AS last_message_id
    FROM islands
    GROUP BY match_id, scored_by, run
)
SELECT match_id, team, count(*) OVER side AS runs, longest, first_message_id, last_message_id
FROM streaks
WINDOW side AS (PARTITION BY match_id, team)
QUALIFY row_number() OVER (side ORDER BY longest DESC, first_message_id) = 1
