WITH decided AS (
    SELECT match_id, [reported_setsA, reported_setsB] AS reported,
        list_transform(listed_sets, lambda s: CASE
            WHEN s.gamesA <> s.gamesB THEN s.gamesA > s.gamesB
            WHEN s.gamesA = s.gamesB AND s.tieBreakScore.pointsA <> s.tieBreakScore.pointsB
                THEN s.tieBreakScore.pointsA > s.tieBreakScore.pointsB
        END::INT) AS for_a
    FROM log_events
    WHERE event_type = 'PointScored' AND len(listed_sets) > 0
        AND reported_setsA IS NOT NULL AND reported_setsB IS NOT NULL
), reports AS (
    SELECT match_id, reported, list_sum(for_a) AS sets_a, len(for_a) - sets_a AS sets_b,
        sets_a - for_a[-1] AS earlier_a, sets_b - (1 - for_a[-1]) AS earlier_b
    FROM decided
    WHERE list_count(for_a) = len(for_a)
), counted AS (
    SELECT match_id, count(*) AS checked,
        count(*) FILTER (reported = [sets_a, sets_b]) AS correct,
        count(*) FILTER (reported = [0, 0]) AS stuck,
        count(*) FILTER (reported = [sets_b, sets_a]) AS swapped,
        count(*) FILTER (reported = [earlier_a, earlier_b]) AS behind
    FROM reports
    GROUP BY match_id
)
SELECT *, CASE
    WHEN greatest(correct, stuck, swapped, behind) <= checked / 2 THEN 'unexplained'
    WHEN correct > greatest(stuck, swapped, behind) THEN 'correct'
    WHEN stuck > greatest(correct, swapped, behind) THEN 'stuck'
    WHEN swapped > greatest(correct, stuck, behind) THEN 'swapped'
    WHEN behind > greatest(correct, stuck, swapped) THEN 'behind'
    ELSE 'ambiguous'
END AS diagnosis
FROM counted
