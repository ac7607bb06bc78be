WITH records AS (
    SELECT DISTINCT record_id, shard, arrived_utc, doc IS NULL AS is_unreadable,
        (epoch_us(arrived_utc) - epoch_us(event_time)) / 1000 AS delay_ms
    FROM feed_rows
)
SELECT shard, time_bucket(INTERVAL 5 MINUTE, arrived_utc) AS window_start, count(*) AS records,
    count(*) FILTER (is_unreadable) AS unreadable, count(*) FILTER (delay_ms > 60000) AS late,
    avg(delay_ms) AS mean_delay_ms, max(delay_ms) AS max_delay_ms
FROM records
GROUP BY shard, window_start
