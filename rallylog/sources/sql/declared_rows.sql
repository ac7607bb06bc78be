-- Every leaf of the declared schema. A mistyped number, object or array reads as null.
SELECT *,
    doc ->> '$.delayStatus' AS match_element_delayStatus,
    doc ->> '$.details.pointType' AS match_element_details_pointType,
    doc ->> '$.details.scoredBy' AS match_element_details_scoredBy,
    doc ->> '$.eventElementType' AS match_element_eventElementType,
    doc ->> '$.faultType' AS match_element_faultType,
    try_cast(regexp_extract(doc -> '$.matchStatus.courtNum', '^-?\d+$') AS BIGINT)
        AS match_element_matchStatus_courtNum,
    doc ->> '$.matchStatus.firstServer' AS match_element_matchStatus_firstServer,
    doc ->> '$.matchStatus.matchState.challengeEnded'
        AS match_element_matchStatus_matchState_challengeEnded,
    doc ->> '$.matchStatus.matchState.evaluationStarted'
        AS match_element_matchStatus_matchState_evaluationStarted,
    doc ->> '$.matchStatus.matchState.locationTimestamp'
        AS match_element_matchStatus_matchState_locationTimestamp,
    try_cast(regexp_extract(doc -> '$.matchStatus.matchState.playerId', '^-?\d+$') AS BIGINT)
        AS match_element_matchStatus_matchState_playerId,
    doc ->> '$.matchStatus.matchState.state' AS match_element_matchStatus_matchState_state,
    doc ->> '$.matchStatus.matchState.team' AS match_element_matchStatus_matchState_team,
    doc ->> '$.matchStatus.matchState.treatmentEnded'
        AS match_element_matchStatus_matchState_treatmentEnded,
    doc ->> '$.matchStatus.matchState.treatmentLocation'
        AS match_element_matchStatus_matchState_treatmentLocation,
    doc ->> '$.matchStatus.matchState.treatmentStarted'
        AS match_element_matchStatus_matchState_treatmentStarted,
    doc ->> '$.matchStatus.matchState.won' AS match_element_matchStatus_matchState_won,
    try_cast(regexp_extract(doc -> '$.matchStatus.numSets', '^-?\d+$') AS BIGINT)
        AS match_element_matchStatus_numSets,
    doc ->> '$.matchStatus.scoringType' AS match_element_matchStatus_scoringType,
    doc ->> '$.matchStatus.teamAPlayer1' AS match_element_matchStatus_teamAPlayer1,
    doc ->> '$.matchStatus.teamAPlayersDetails.player1Country'
        AS match_element_matchStatus_teamAPlayersDetails_player1Country,
    doc ->> '$.matchStatus.teamAPlayersDetails.player1Id'
        AS match_element_matchStatus_teamAPlayersDetails_player1Id,
    doc ->> '$.matchStatus.teamBPlayer1' AS match_element_matchStatus_teamBPlayer1,
    doc ->> '$.matchStatus.teamBPlayersDetails.player1Country'
        AS match_element_matchStatus_teamBPlayersDetails_player1Country,
    doc ->> '$.matchStatus.teamBPlayersDetails.player1Id'
        AS match_element_matchStatus_teamBPlayersDetails_player1Id,
    doc ->> '$.matchStatus.tieBreakType' AS match_element_matchStatus_tieBreakType,
    doc ->> '$.matchStatus.tossChooser' AS match_element_matchStatus_tossChooser,
    doc ->> '$.matchStatus.tossWinner' AS match_element_matchStatus_tossWinner,
    doc ->> '$.matchStatus.umpire' AS match_element_matchStatus_umpire,
    doc ->> '$.matchStatus.umpireCode' AS match_element_matchStatus_umpireCode,
    doc ->> '$.matchStatus.umpireCountry' AS match_element_matchStatus_umpireCountry,
    doc ->> '$.matchTime' AS match_element_matchTime,
    doc ->> '$.nextServer.team' AS match_element_nextServer_team,
    try_cast(regexp_extract(doc -> '$.numOverrules', '^-?\d+$') AS BIGINT)
        AS match_element_numOverrules,
    try_cast(regexp_extract(doc -> '$.playerId', '^-?\d+$') AS BIGINT) AS match_element_playerId,
    doc ->> '$.reason' AS match_element_reason,
    doc ->> '$.score.currentGameScore.gameType' AS match_element_score_currentGameScore_gameType,
    doc ->> '$.score.currentGameScore.pointsA' AS match_element_score_currentGameScore_pointsA,
    doc ->> '$.score.currentGameScore.pointsB' AS match_element_score_currentGameScore_pointsB,
    try_cast(regexp_extract(doc -> '$.score.currentSetScore.gamesA', '^-?\d+$') AS BIGINT)
        AS match_element_score_currentSetScore_gamesA,
    try_cast(regexp_extract(doc -> '$.score.currentSetScore.gamesB', '^-?\d+$') AS BIGINT)
        AS match_element_score_currentSetScore_gamesB,
    try_cast(regexp_extract(doc -> '$.score.overallSetScore.setsA', '^-?\d+$') AS BIGINT)
        AS match_element_score_overallSetScore_setsA,
    try_cast(regexp_extract(doc -> '$.score.overallSetScore.setsB', '^-?\d+$') AS BIGINT)
        AS match_element_score_overallSetScore_setsB,
    CASE WHEN json_type(doc, '$.score.previousSetsScore') = 'ARRAY' THEN list_transform(
        json_extract(doc, '$.score.previousSetsScore[*]'),
        lambda s: CASE WHEN json_type(s) = 'OBJECT' THEN {
            'gamesA': try_cast(regexp_extract(s -> '$.gamesA', '^-?\d+$') AS BIGINT),
            'gamesB': try_cast(regexp_extract(s -> '$.gamesB', '^-?\d+$') AS BIGINT),
            'tieBreakScore': CASE WHEN json_type(s, '$.tieBreakScore') = 'OBJECT' THEN {
                'pointsA':
                    try_cast(regexp_extract(s -> '$.tieBreakScore.pointsA', '^-?\d+$') AS BIGINT),
                'pointsB':
                    try_cast(regexp_extract(s -> '$.tieBreakScore.pointsB', '^-?\d+$') AS BIGINT)
            } END
        } END
    ) END AS match_element_score_previousSetsScore,
    try_cast(regexp_extract(doc -> '$.seqNum', '^-?\d+$') AS BIGINT) AS match_element_seqNum,
    doc ->> '$.server.team' AS match_element_server_team,
    doc ->> '$.team' AS match_element_team,
    doc ->> '$.time' AS match_element_time,
    doc ->> '$.timestamp' AS match_element_timestamp,
    doc ->> '$.won' AS match_element_won
FROM json_rows
