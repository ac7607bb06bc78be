-- The declared fields under short names.
SELECT *,
    match_element_eventElementType AS event_type,
    match_element_seqNum AS seq_num,
    match_element_server_team AS server_team,
    match_element_details_scoredBy AS scored_by,
    match_element_details_pointType AS point_type,
    match_element_matchStatus_matchState_state AS state,
    match_element_matchStatus_teamAPlayer1 AS player_a,
    match_element_matchStatus_teamBPlayer1 AS player_b,
    match_element_matchStatus_teamAPlayersDetails_player1Id AS player_a_id,
    match_element_matchStatus_teamBPlayersDetails_player1Id AS player_b_id,
    match_element_score_currentGameScore_gameType AS game_type,
    match_element_score_currentGameScore_pointsA AS points_a,
    match_element_score_currentGameScore_pointsB AS points_b,
    match_element_score_currentSetScore_gamesA AS games_a,
    match_element_score_currentSetScore_gamesB AS games_b,
    match_element_score_overallSetScore_setsA AS reported_setsA,
    match_element_score_overallSetScore_setsB AS reported_setsB,
    match_element_score_previousSetsScore AS listed_sets,
    coalesce(len(list_filter(listed_sets, lambda s: s.gamesA > s.gamesB)), 0)::INT AS sets_a,
    coalesce(len(list_filter(listed_sets, lambda s: s.gamesA < s.gamesB)), 0)::INT AS sets_b,
    coalesce(len(list_filter(listed_sets, lambda s: s.gamesA = s.gamesB)), 0)::INT AS level_sets,
    json_type(doc, '$.score') = 'OBJECT' AS has_score,
    event_type = 'MatchStatusUpdate' AND state = 'PlayersArriveOnCourt' AS is_arrival,
    if(event_type IN ('PointFault', 'PointScored', 'PhysioCalled'), event_type, NULL) AS decider,
    timezone('UTC', try_cast(regexp_extract(
        match_element_timestamp,
        '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}(Z|[+-](0\d|1[0-7]):[0-5]\d)$'
    ) AS TIMESTAMPTZ)) AS event_time,
    make_timestamp(epoch_us(arrived_at)) AS arrived_utc
FROM declared_rows
