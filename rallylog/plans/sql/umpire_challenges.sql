WITH umpires AS (
    SELECT match_id, arg_max(match_element_matchStatus_umpireCode, message_id) AS umpire_code
    FROM log_events
    WHERE event_type = 'MatchStatusUpdate' AND match_element_matchStatus_umpireCode IS NOT NULL
    GROUP BY match_id
), calls AS (
    SELECT match_id, event_type, match_element_matchStatus_matchState_won AS won,
        event_type = 'MatchStatusUpdate' AND state = 'ChallengeDecided' AS is_challenge
    FROM log_events
)
SELECT umpire_code, count(DISTINCT match_id) AS matches,
    count(*) FILTER (is_challenge) AS challenges,
    count(*) FILTER (is_challenge AND won = 'Yes') AS challenges_won,
    count(*) FILTER (event_type = 'UmpireOverrule') AS overrules,
    challenges_won / nullif(challenges, 0) AS success_rate
FROM umpires
JOIN calls USING (match_id)
GROUP BY umpire_code
