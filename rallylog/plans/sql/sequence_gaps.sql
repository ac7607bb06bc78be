WITH neighbours AS (
    SELECT match_id, message_id::HUGEINT AS low,
        lead(message_id) OVER (PARTITION BY match_id ORDER BY message_id) AS high
    FROM keystrokes
    WHERE match_id IS NOT NULL AND message_id IS NOT NULL
)
SELECT match_id, (low + 1)::BIGINT AS first_missing, high - 1 AS last_missing,
    try_cast(high - low - 1 AS BIGINT) AS missing,
    (
        SELECT count(DISTINCT message_id) FROM feed_records f
        WHERE f.match_id = n.match_id AND f.message_id > low AND f.message_id < high
    ) AS in_feed
FROM neighbours n
WHERE high - low > 1
