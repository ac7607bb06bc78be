SELECT least(winner_id, loser_id) AS player_1, greatest(winner_id, loser_id) AS player_2,
    count(*) AS matches,
    count(*) FILTER (winner_id < loser_id) AS wins_1,
    count(*) FILTER (winner_id > loser_id) AS wins_2,
    sum(if(winner_id < loser_id, winner_points, loser_points))::BIGINT AS points_1,
    sum(if(winner_id > loser_id, winner_points, loser_points))::BIGINT AS points_2
FROM match_results
GROUP BY player_1, player_2
