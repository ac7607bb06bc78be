WITH points AS (
    SELECT *, coalesce(len(listed_sets), CASE WHEN 'OBJECT' IN (
        json_type(doc, '$.score.currentGameScore'), json_type(doc, '$.score.overallSetScore')
    ) THEN 0 END) AS listed
    FROM log_events WHERE event_type = 'PointScored'
), fresh_starts AS (
    SELECT match_id, message_id FROM points WHERE listed IS NOT NULL
    WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
    QUALIFY listed < lag(listed) OVER w AND lead(listed) OVER w < lag(listed) OVER w
        AND lead(listed, 2) OVER w < lag(listed) OVER w
), scored AS (
    SELECT *, (
        SELECT count(*) FROM fresh_starts f
        WHERE f.match_id = p.match_id AND f.message_id <= p.message_id
    ) AS restarts
    FROM points p
), endings AS (
    SELECT match_id, restarts, message_id, event_time, listed, listed_sets[-1] AS result
    FROM scored
    QUALIFY listed > max(listed) OVER (
        PARTITION BY match_id, restarts ORDER BY message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT e.match_id, e.restarts, e.listed::INT AS set_no,
    min(p.message_id) AS first_message_id, e.message_id AS last_message_id,
    result.gamesA AS games_a, result.gamesB AS games_b,
    CASE
        WHEN result.gamesA > result.gamesB THEN 'TeamA'
        WHEN result.gamesA < result.gamesB THEN 'TeamB'
        WHEN result.gamesA IS NULL OR result.gamesB IS NULL THEN NULL
        WHEN result.tieBreakScore.pointsA > result.tieBreakScore.pointsB THEN 'TeamA'
        WHEN result.tieBreakScore.pointsA < result.tieBreakScore.pointsB THEN 'TeamB'
    END AS winner,
    count(*) FILTER (scored_by = 'TeamA') AS points_a,
    count(*) FILTER (scored_by = 'TeamB') AS points_b,
    count(*) FILTER (point_type = 'Ace') AS aces,
    epoch_ms(e.event_time) - epoch_ms(first(p.event_time ORDER BY p.message_id)) AS duration_ms
FROM scored p
ASOF JOIN endings e
    ON p.match_id = e.match_id AND p.restarts = e.restarts AND p.message_id <= e.message_id
GROUP BY e.match_id, e.restarts, e.listed, e.message_id, e.event_time, result
