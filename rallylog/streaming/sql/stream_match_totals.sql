SELECT match_id, count(*) AS events, count(*) FILTER (point_type = 'Ace') AS TotalMatchAces,
    count(*) FILTER (event_type = 'PointFault') AS faults,
    count(*) FILTER (event_type = 'PointLet') AS lets,
    count(*) FILTER (event_type = 'PointScored' AND scored_by = 'TeamA') AS points_a,
    count(*) FILTER (event_type = 'PointScored' AND scored_by = 'TeamB') AS points_b
FROM feed_events
GROUP BY match_id
