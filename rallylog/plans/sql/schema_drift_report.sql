SELECT path, issue, count(DISTINCT record_id) AS records, count(DISTINCT match_id) AS matches,
    make_timestamp(epoch_us(min(arrived_at))) AS first_seen,
    make_timestamp(epoch_us(max(arrived_at))) AS last_seen
FROM document_issues
JOIN feed_records USING (record_id)
WHERE NOT contains(path, '[]')
GROUP BY path, issue
