-- The latest readable version of each message in the feed.
SELECT * FROM feed_rows
WHERE match_id IS NOT NULL AND message_id IS NOT NULL AND doc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, message_id ORDER BY arrived_at DESC, record_id DESC
) = 1
