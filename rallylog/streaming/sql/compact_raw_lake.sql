SELECT * FROM stream_land_raw
QUALIFY arrival_date = max(arrival_date) OVER () OR row_number() OVER (PARTITION BY record_id) = 1
