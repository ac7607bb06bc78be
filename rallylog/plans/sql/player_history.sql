WITH sides AS (
    SELECT match_id, event_time, unnest(['A', 'B']) AS side,
        unnest([player_a_id, player_b_id]) AS player_id,
        unnest([player_a, player_b]) AS player_name,
        unnest([
            match_element_matchStatus_teamAPlayersDetails_player1Country,
            match_element_matchStatus_teamBPlayersDetails_player1Country
        ]) AS country
    FROM last_arrivals
), marked AS (
    SELECT *, [player_name, country] IS DISTINCT FROM lag([player_name, country])
        OVER (PARTITION BY player_id ORDER BY event_time, match_id, side) AS opens
    FROM sides
    WHERE event_time IS NOT NULL AND player_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY player_id ORDER BY event_time, match_id, side) AS version_no
    FROM marked
)
SELECT player_id, version_no, player_name, country, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY player_id ORDER BY version_no) AS valid_to,
    count(*) AS appearances
FROM numbered
GROUP BY player_id, version_no, player_name, country
