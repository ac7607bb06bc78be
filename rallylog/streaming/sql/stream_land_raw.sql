SELECT record_id, shard, make_timestamp(epoch_us(arrived_at)) AS arrived_at, match_id, message_id,
    match_element, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date
FROM feed_records
