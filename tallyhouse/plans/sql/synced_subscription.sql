SELECT * FROM raw_subscription
UNION ALL BY NAME
SELECT * EXCLUDE (record_id, written_at, synced_at) FROM (SELECT DISTINCT * FROM feed_subscription)
