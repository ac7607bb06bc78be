WITH spans AS (
    SELECT min(event_time) AS began, max(event_time) AS ended FROM log_events
    WHERE event_time IS NOT NULL
    GROUP BY match_id
), starts AS (
    SELECT began, (SELECT count(*) FROM spans o WHERE s.began BETWEEN o.began AND o.ended) AS live
    FROM spans s
)
SELECT began::DATE AS start_date, count(*) AS matches_started, max(live) AS peak_live,
    first(began ORDER BY live DESC, began) AS peak_at
FROM starts
GROUP BY start_date
