-- The declared schema as dotted paths, with DuckDB's names for the kinds of JSON value.
SELECT * FROM (VALUES
    ('', 'OBJECT'),
    ('delayStatus', 'VARCHAR'),
    ('details', 'OBJECT'),
    ('details.pointType', 'VARCHAR'),
    ('details.scoredBy', 'VARCHAR'),
    ('eventElementType', 'VARCHAR'),
    ('faultType', 'VARCHAR'),
    ('matchStatus', 'OBJECT'),
    ('matchStatus.courtNum', 'BIGINT'),
    ('matchStatus.firstServer', 'VARCHAR'),
    ('matchStatus.matchState', 'OBJECT'),
    ('matchStatus.matchState.challengeEnded', 'VARCHAR'),
    ('matchStatus.matchState.evaluationStarted', 'VARCHAR'),
    ('matchStatus.matchState.locationTimestamp', 'VARCHAR'),
    ('matchStatus.matchState.playerId', 'BIGINT'),
    ('matchStatus.matchState.state', 'VARCHAR'),
    ('matchStatus.matchState.team', 'VARCHAR'),
    ('matchStatus.matchState.treatmentEnded', 'VARCHAR'),
    ('matchStatus.matchState.treatmentLocation', 'VARCHAR'),
    ('matchStatus.matchState.treatmentStarted', 'VARCHAR'),
    ('matchStatus.matchState.won', 'VARCHAR'),
    ('matchStatus.numSets', 'BIGINT'),
    ('matchStatus.scoringType', 'VARCHAR'),
    ('matchStatus.teamAPlayer1', 'VARCHAR'),
    ('matchStatus.teamAPlayersDetails', 'OBJECT'),
    ('matchStatus.teamAPlayersDetails.player1Country', 'VARCHAR'),
    ('matchStatus.teamAPlayersDetails.player1Id', 'VARCHAR'),
    ('matchStatus.teamBPlayer1', 'VARCHAR'),
    ('matchStatus.teamBPlayersDetails', 'OBJECT'),
    ('matchStatus.teamBPlayersDetails.player1Country', 'VARCHAR'),
    ('matchStatus.teamBPlayersDetails.player1Id', 'VARCHAR'),
    ('matchStatus.tieBreakType', 'VARCHAR'),
    ('matchStatus.tossChooser', 'VARCHAR'),
    ('matchStatus.tossWinner', 'VARCHAR'),
    ('matchStatus.umpire', 'VARCHAR'),
    ('matchStatus.umpireCode', 'VARCHAR'),
    ('matchStatus.umpireCountry', 'VARCHAR'),
    ('matchTime', 'VARCHAR'),
    ('nextServer', 'OBJECT'),
    ('nextServer.team', 'VARCHAR'),
    ('numOverrules', 'BIGINT'),
    ('playerId', 'BIGINT'),
    ('reason', 'VARCHAR'),
    ('score', 'OBJECT'),
    ('score.currentGameScore', 'OBJECT'),
    ('score.currentGameScore.gameType', 'VARCHAR'),
    ('score.currentGameScore.pointsA', 'VARCHAR'),
    ('score.currentGameScore.pointsB', 'VARCHAR'),
    ('score.currentSetScore', 'OBJECT'),
    ('score.currentSetScore.gamesA', 'BIGINT'),
    ('score.currentSetScore.gamesB', 'BIGINT'),
    ('score.overallSetScore', 'OBJECT'),
    ('score.overallSetScore.setsA', 'BIGINT'),
    ('score.overallSetScore.setsB', 'BIGINT'),
    ('score.previousSetsScore', 'ARRAY'),
    ('score.previousSetsScore[]', 'OBJECT'),
    ('score.previousSetsScore[].gamesA', 'BIGINT'),
    ('score.previousSetsScore[].gamesB', 'BIGINT'),
    ('score.previousSetsScore[].tieBreakScore', 'OBJECT'),
    ('score.previousSetsScore[].tieBreakScore.pointsA', 'BIGINT'),
    ('score.previousSetsScore[].tieBreakScore.pointsB', 'BIGINT'),
    ('seqNum', 'BIGINT'),
    ('server', 'OBJECT'),
    ('server.team', 'VARCHAR'),
    ('team', 'VARCHAR'),
    ('time', 'VARCHAR'),
    ('timestamp', 'VARCHAR'),
    ('won', 'VARCHAR')
) AS declared (path, kind)
